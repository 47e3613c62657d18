"""Markup-based boilerplate detection for a single page, applied before any cross-page comparison."""

from dosegrid.llm.outline import Element

# Tags, and keywords in class, id and role attributes, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
_MAIN_TAGS = frozenset({"article", "main"})
# Keywords that mark a header as part of the article, as in the class entry-header.
_ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})


def flag_boilerplate_elements(elements: list[Element]) -> list[bool]:
    """Return whether each element's direct text is boilerplate, based on the markup alone.

    Text is boilerplate if it is inside a hidden element or one labelled as a menu, advert, comment or similar,
    or if it is outside an `article` and consists mostly of links. If `article` and `main` elements contain
    most of the remaining text, all text outside them is also boilerplate.
    """
    is_wrapper = _flag_article_wrappers(elements)
    in_boilerplate, in_main, in_article = ([False] * len(elements) for _ in range(3))
    for index, element in enumerate(elements):
        hints = _BOILERPLATE_NAMES.intersection(
            element.names
        ) | _BOILERPLATE_TAGS.intersection([element.tag])
        if in_main[element.parent] or _ARTICLE_NAMES.intersection(element.names):
            hints -= {"header"}
        in_boilerplate[index] = (
            in_boilerplate[element.parent]
            or element.hidden
            or (bool(hints) and not is_wrapper[index])
        )
        in_main[index] = in_main[element.parent] or element.tag in _MAIN_TAGS
        in_article[index] = in_article[element.parent] or element.tag == "article"

    boilerplate_flags = [
        inside_boilerplate
        or (not inside_article and 2 * element.link_chars > element.chars)
        for element, inside_boilerplate, inside_article in zip(
            elements, in_boilerplate, in_article
        )
    ]
    content_chars = [
        0 if is_boilerplate else element.chars
        for element, is_boilerplate in zip(elements, boilerplate_flags)
    ]
    main_has_most_text = 2 * sum(
        n_chars for n_chars, inside_main in zip(content_chars, in_main) if inside_main
    ) > sum(content_chars)
    return [
        is_boilerplate or (main_has_most_text and not inside_main)
        for is_boilerplate, inside_main in zip(boilerplate_flags, in_main)
    ]


def _flag_article_wrappers(elements: list[Element]) -> list[bool]:
    """Return whether each element wraps the article, in which case classes like `with-sidebar` on it are ignored.

    A wrapper contains either the `main` element, or a headline and most of the page's text.
    """
    subtree_chars = [element.chars for element in elements]
    has_headline = [element.has_headline for element in elements]
    has_main = [element.tag == "main" for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        subtree_chars[parent] += subtree_chars[index]
        has_headline[parent] |= has_headline[index]
        has_main[parent] |= has_main[index]
    return [
        main or (headline and 2 * n_chars > subtree_chars[0])
        for main, headline, n_chars in zip(has_main, has_headline, subtree_chars)
    ]
