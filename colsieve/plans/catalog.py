"""Table schemas, column roles and loaders for a mortality registry and its feature studies.

Each table is a `<name>.parquet` file or directory under a common data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colsieve.bounded import collect_bounded
from colsieve.learning.dataset import TrainingSet, usable_rows
from colsieve.operators.cleaning import TableSpec
from colsieve.operators.trials import filter_valid_scores
from colsieve.sources.workbooks import SHEET_ROW
from colsieve.streaming.runner import read_parquet_stream

# The length of the cohort's feature vectors and masks, and the number of classes.
N_FEATURES = 24
N_CLASSES = 5

TARGET = "label_cid"

# Dates of death and birth, plus the cause codes and certificate lines that leak the target.
DENY_LIST = (
    "dtobito",
    "dtnasc",
    "causabas",
    "causabas_categoria",
    "causabas_subcategoria",
    "linhaa",
    "linhab",
    "linhac",
    "linhad",
    "linhaii",
    "causabas_o",
    "cb_pre",
)

RECORDS_SPEC = TableSpec(TARGET, identity=("record_id",), deny_list=DENY_LIST)
SHEETS_SPEC = TableSpec(
    TARGET,
    identity=SHEET_ROW,
    deny_list=DENY_LIST,
    categorical=("escolaridade", "estado", "cirurgia"),
)
ORDERS_SPEC = TableSpec(
    "o_orderstatus", identity=("o_orderkey",), categorical=("o_orderpriority",)
)

# The data columns of a death record, in schema order.
RECORD_COLUMNS = {
    "dtobito": "string",
    "dtnasc": "string",
    "ano_obito": "int",
    "idade": "double",
    "sexo": "string",
    "estado_civil": "int",
    "escolaridade": "string",
    "ocupacao": "string",
    "estado": "string",
    "municipio": "string",
    "capital": "boolean",
    "indice_social": "double",
    "renda": "string",
    "filhos": "int",
    "imc": "double",
    "meses_doenca": "string",
    "local_obito": "int",
    "estabelecimento": "string",
    "distancia_km": "double",
    "assist_medica": "string",
    "exame": "string",
    "cirurgia": "string",
    "necropsia": "string",
    "dt_registro": "date",
    "fonte_invest": "string",
    "semanas_gestacao": "int",
    "peso_nascer": "double",
    "observacao": "string",
    "causabas": "string",
    "causabas_categoria": "string",
    "causabas_subcategoria": "string",
    "linhaa": "string",
    "linhab": "string",
    "linhac": "string",
    "linhad": "string",
    "linhaii": "string",
    "causabas_o": "string",
    "cb_pre": "string",
    "label_cid": "string",
}

# Death record features with few missing values, grouped by type.
NUMERIC_FEATURES = (
    "ano_obito",
    "idade",
    "estado_civil",
    "capital",
    "indice_social",
    "renda",
    "filhos",
    "imc",
    "local_obito",
    "distancia_km",
)
CATEGORICAL_FEATURES = (
    "sexo",
    "escolaridade",
    "ocupacao",
    "estado",
    "municipio",
    "meses_doenca",
    "estabelecimento",
    "assist_medica",
    "exame",
    "cirurgia",
    "necropsia",
    "dt_registro",
)

# The columns of an uploaded spreadsheet.
SHEET_COLUMNS = {
    "dtobito": "date",
    "ano_obito": "double",
    "idade": "double",
    "escolaridade": "string",
    "estado": "string",
    "capital": "boolean",
    "renda": "double",
    "filhos": "double",
    "imc": "double",
    "local_obito": "double",
    "cirurgia": "string",
    "semanas_gestacao": "double",
    "causabas": "string",
    "label_cid": "string",
}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SCHEMAS = {
    # The registry's raw export. IDs are unique, but records may otherwise be duplicates.
    "death_records": f"record_id bigint, {_to_ddl(RECORD_COLUMNS)}",
    # New and updated records. Rows with the same delivery ID are duplicates.
    "record_deliveries": (
        f"delivery_id bigint, record_id bigint, sent_at timestamp_ntz, {_to_ddl(RECORD_COLUMNS)}"
    ),
    # Uploaded spreadsheets, some of which are corrupt.
    "workbooks": "file_id bigint, file_name string, file_bytes binary",
    # A cohort that is already scaled and split, with its feature and class lookup tables.
    "feature_rows": "sample_id bigint, split_name string, label bigint, features array<double>",
    "feature_names": "feature_name string, feature_idx bigint",
    "class_names": "class_name string, label bigint",
    # Subsets submitted by analysts for scoring, and scores saved by earlier studies.
    "candidate_subsets": "candidate_id bigint, study_id bigint, mask_key string",
    "stored_scores": "study_id bigint, mask_key string, f1 double, stored_at timestamp_ntz",
    # Subsets scored during searches. Rows with the same trial number in a run are duplicates.
    "subset_trials": """
        study_id bigint, run_id bigint, trial_no int, generation int, mask_key string, f1 double,
        logged_at timestamp_ntz
    """,
    # Training and search metrics for steps 0 to 199. Repeated rows for a step are duplicates.
    "metric_log": """
        study_id bigint, run_id bigint, metric_name string, step_no int, reading double,
        logged_at timestamp_ntz
    """,
    # Logits from external classifiers. Rows with the same model and case IDs are duplicates.
    "model_outputs": """
        model_id bigint, case_id bigint, split_name string, label bigint, logits array<double>,
        scored_at timestamp_ntz
    """,
}


def sheet_schema() -> StructType:
    """Return the declared schema of an uploaded spreadsheet."""
    return StructType.fromDDL(_to_ddl(SHEET_COLUMNS))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS.get(name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # The streaming source accepts a single file only via a glob; the braces make the path a glob.
    return read_parquet_stream(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])


def feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the cohort's feature names, ordered by their index in vectors and masks."""
    names_df = table(spark, data_dir, "feature_names").select(
        "feature_idx", "feature_name"
    )
    return [
        name
        for _, name in sorted(collect_bounded(names_df, N_FEATURES, "feature names"))
    ]


def class_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the cohort's class names, ordered by label."""
    names_df = table(spark, data_dir, "class_names").select("label", "class_name")
    return [
        name for _, name in sorted(collect_bounded(names_df, N_CLASSES, "class names"))
    ]


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of `feature_rows`."""
    return usable_rows(table(spark, data_dir, "feature_rows"), N_FEATURES, N_CLASSES)


def load_training_set(
    spark: SparkSession, data_dir: str, holdout_split: str = "val"
) -> TrainingSet:
    """Load the cohort's train split and one holdout split."""
    return TrainingSet(
        load_cohort(spark, data_dir), N_FEATURES, N_CLASSES, holdout_split
    )


def load_valid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of `subset_trials` that have a valid mask and F1, and add their fitness."""
    return filter_valid_scores(table(spark, data_dir, "subset_trials"), N_FEATURES)
