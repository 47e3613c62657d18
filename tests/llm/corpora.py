"""Small test corpora. All words, passages and insults in them are synthetic."""

import random
from collections.abc import Sequence

Document = tuple[int | None, str | None]

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "tren",
    "sö",
    "vé",
    "ur",
    "ash",
    "qui",
    "don",
    "ße",
    "ny",
)
_UNUSUAL_CHARACTERS = ("a\u00a0b\x1cc\x85d\u2028e", "日本語 😀 Ünï\x00code\r\n")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    *_UNUSUAL_CHARACTERS,
)


def generate_words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words, varied enough that longer n-grams do not repeat by chance."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(rng, num_words, syllables))


def generate_overlapping_corpus(seed: int = 1) -> list[Document]:
    """Generate documents that share passages of varying length and alignment.

    Includes edge-case texts and null, negative and duplicate IDs.
    """
    rng = random.Random(seed)
    passages = [
        generate_words(rng, length) for length in (5, 7, 12, 13, 14, 19, 26, 60)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(70):
        parts = [
            generate_words(rng, rng.randint(0, 9))
            + rng.choice(passages)[rng.randint(0, 2) :]
            for _ in range(3)
        ]
        texts.append(
            "".join(
                word + rng.choice([" "] * 30 + ["\n", "\t ", "\r\n"])
                for part in parts
                for word in part
            )
        )
    texts += [generate_text(rng, 40)] * 12 + [
        "ha " * 40,
        "ha " * 300,
        "x" * 49,
        "x" * 50,
        "x" * 5000,
        "é" * 60,
        "aé" * 99,
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(12)]
    texts.append(
        " ".join(generate_words(rng, 9000) + passages[-1] + generate_words(rng, 9000))
    )
    rng.shuffle(texts)
    docs: list[Document] = list(
        zip(rng.sample(range(-50, 10**12), len(texts) - 1) + [-7], texts)
    )
    single_id_text = generate_text(rng, 30)
    duplicate_id_docs = [
        docs[3],
        (docs[5][0], single_id_text),
        (docs[5][0], single_id_text + " more"),
    ]
    return [*docs, *duplicate_id_docs, (None, texts[9]), (None, generate_text(rng, 20))]


def rank(doc_id: int | None) -> float:
    """Return the sort key for a document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def flag_repeated_items(
    docs: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Flag, by brute force, the items covered by a window that also occurs in a document with a smaller ID."""
    min_rank_by_window = {}
    for doc_id, items in docs:
        for start in range(len(items) - window_size + 1):
            window = items[start : start + window_size]
            min_rank_by_window[window] = min(
                min_rank_by_window.get(window, float("inf")), rank(doc_id)
            )
    flags_per_doc = [[False] * len(items) for _, items in docs]
    for (doc_id, items), flags in zip(docs, flags_per_doc):
        for start in range(len(items) - window_size + 1):
            if min_rank_by_window[items[start : start + window_size]] < rank(doc_id):
                flags[start : start + window_size] = [True] * window_size
    return flags_per_doc


def flags_to_spans(flags: Sequence[bool]) -> list[dict[str, int]]:
    """Return a half-open span for each maximal run of true flags."""
    boundaries = [
        index
        for index, (previous, current) in enumerate(
            zip([False, *flags], [*flags, False])
        )
        if previous != current
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
