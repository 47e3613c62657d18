"""Declared schemas of the screen's tables, and column-to-header mappings for delivered files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

Columns = Mapping[str, str]

RESPONSES: Columns = {
    "row_no": "bigint",
    "cosmic_id": "bigint",
    "cell_line_name": "string",
    "tcga_desc": "string",
    "drug_id": "bigint",
    "drug_name": "string",
    "ln_ic50": "double",
    "auc": "double",
    "z_score": "double",
    "tissue_1": "string",
    "tissue_2": "string",
    "cancer_type": "string",
    "msi": "string",
    "medium": "string",
    "growth": "string",
    "cna": "string",
    "gene_expression": "string",
    "methylation": "string",
    "drug_target": "string",
    "pathway": "string",
}
CURVE_FITS: Columns = {
    "nlme_curve_id": "bigint",
    "dataset": "string",
    "nlme_result_id": "bigint",
    "cosmic_id": "bigint",
    "cell_line_name": "string",
    "model_id": "string",
    "tcga_desc": "string",
    "drug_id": "bigint",
    "drug_name": "string",
    "putative_target": "string",
    "pathway_name": "string",
    "company_id": "bigint",
    "webrelease": "string",
    "min_conc": "double",
    "max_conc": "double",
    "ln_ic50": "double",
    "auc": "double",
    "rmse": "double",
    "z_score": "double",
}
CELL_LINES: Columns = {
    "cosmic_id": "bigint",
    "sample_name": "string",
    "wes": "string",
    "cna": "string",
    "gene_expression": "string",
    "methylation": "string",
    "drug_response": "string",
    "tissue_1": "string",
    "tissue_2": "string",
    "cancer_type": "string",
    "msi": "string",
    "medium": "string",
    "growth": "string",
}
COMPOUNDS: Columns = {
    "drug_id": "bigint",
    "screening_site": "string",
    "drug_name": "string",
    "synonyms": "string",
    "drug_target": "string",
    "pathway": "string",
}
CANCER_CODES: Columns = {"row_no": "bigint", "code": "string", "full_name": "string"}
REFITS: Columns = {
    "refit_id": "bigint",
    "nlme_curve_id": "bigint",
    "cosmic_id": "bigint",
    "drug_id": "bigint",
    "tcga_desc": "string",
    "ln_ic50": "double",
    "withdrawn": "boolean",
    "fitted_at": "timestamp",
    "sent_at": "timestamp",
}
FILES: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp",
    "file_bytes": "binary",
}

TABLES: Mapping[str, Columns] = {
    "responses": RESPONSES,
    "curve_fits": CURVE_FITS,
    "cell_lines": CELL_LINES,
    "compounds": COMPOUNDS,
    "cancer_codes": CANCER_CODES,
    "refits": REFITS,
    "csv_files": FILES,
    "zip_files": {**FILES, "layout": "string"},
    "xlsx_files": FILES,
}

# Headers that differ from the upper-cased column name.
DESCRIPTIVE_HEADERS = {
    "tissue_1": "Tissue descriptor 1",
    "tissue_2": "Tissue descriptor 2",
    "cancer_type": "Cancer Type (matching label)",
    "msi": "Microsatellite instability Status (MSI)",
    "medium": "Screen Medium",
    "growth": "Growth Properties",
    "drug_target": "TARGET",
    "pathway": "TARGET_PATHWAY",
    "sample_name": "Sample Name",
}

# Field values parsed as null in delivered files. These match the default NA values in pandas.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Layout:
    """The schema of one kind of delivered file: each column's type and header."""

    name: str
    types: Columns
    headers: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The column names, in table order."""
        return list(self.types)


@dataclass(frozen=True)
class ColumnOverrides:
    """Overrides for an input's declared or inferred columns.

    `headers` maps column names to the input's headers, such as `{"ln_ic50": "LN IC50"}`. `schema` adds columns
    or changes their types, such as `"ploidy double, drug_id string"`.
    """

    schema: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> Columns:
        """The type of each column in `schema`. Numeric types widen to the two that files support: bigint and double."""

        def widen_type(dtype: DataType) -> str:
            if isinstance(dtype, NumericType):
                return "bigint" if isinstance(dtype, IntegralType) else "double"
            return dtype.simpleString()

        columns = StructType.fromDDL(self.schema) if self.schema else []
        return {column.name: widen_type(column.dataType) for column in columns}


def file_layout(table: str, **headers: str) -> Layout:
    """Build the layout of the source files for `table`, which have no `row_no` column."""
    types = {
        column: dtype for column, dtype in TABLES[table].items() if column != "row_no"
    }
    header_overrides = DESCRIPTIVE_HEADERS | headers
    return Layout(
        table,
        types,
        {column: header_overrides.get(column, column.upper()) for column in types},
    )


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


RESPONSE_FILES = file_layout("responses")
CURVE_FIT_FILES = file_layout("curve_fits")
CELL_LINE_SHEETS = file_layout("cell_lines", cosmic_id="COSMIC identifier")
ARCHIVE_LAYOUTS = (RESPONSE_FILES, CURVE_FIT_FILES)
