"""Small test corpora. All texts, insults and addresses are synthetic."""

import random
import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from colsieve.bounded import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "ka ri mo sen tul va jo ek lin pa ster hu".split(),
    "south": "bé do zu qui ña fra go xi lhe cão ce bri".split(),
    "east": "да ни ло жу пре ска вы то ме гор".split(),
}
COMMON_WORDS = {"north": "on ja se ei", "south": "o de e em", "east": "и в не"}

# Column names that operators use internally.
CONFLICTING_COLUMNS = """
    row key id doc score kept label share cell draw tokens probability cut firsts intact class_id
    n_words topic start shard arrival traits scan vector block _lane _hash _draw
""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate `n_words` words of a synthetic language, in sentences of five to twelve words."""
    sentences = []
    while n_words > 0:
        length = min(rng.randint(5, 12), n_words)
        sentence = [
            (
                rng.choice(COMMON_WORDS[lang].split())
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def words_of(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts, lang: str = "north") -> DataFrame:
    """Build a documents DataFrame from `texts`, with ids starting at 0."""
    rows = [(i, text, lang, "web", len(text or "")) for i, text in enumerate(texts)]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: nulls in every column, empty, blank and huge texts, duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    return [
        (1, None, "north", "web", None),
        (2, "", None, None, 0),
        (3, " \t\n\r\v\f ", "north", "web", 7),
        (4, generate_text(rng, 100_000), "north", "books", 1),
        (5, duplicate_text, "north", "web", len(duplicate_text)),
        (5, duplicate_text, "north", "web", len(duplicate_text)),
        (6, generate_text(rng, 70), "north", None, 3),
        (6, generate_text(rng, 80, "south"), "south", "web", 4),
        (None, generate_text(rng, 90, "east"), "east", "web", 5),
        (None, None, None, None, None),
        (-7, "x" * 700_000, "north", "web", 6),
        (8, "İ ẞ \0 🙂 é 中文。 123", "south", "web", 7),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `make_edge_case_rows`, with extra conflicting and dotted column names."""
    return with_clashing_columns(
        create_local_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add any `CONFLICTING_COLUMNS` not already present, and a map column with a dotted name."""
    extra_cols = {
        name: lit(name) for name in CONFLICTING_COLUMNS if name not in rows.columns
    }
    return rows.withColumns(extra_cols).withColumn("a.b", create_map(lit(1), lit(2)))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that the conflicting columns are still present with their original values."""
    assert "a.b" in df.columns
    assert {tuple(row) for row in df.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


@contextmanager
def as_on_a_cluster(spark: SparkSession):
    """Simulate large inputs: disable auto-broadcast and partition coalescing, shrink Arrow batches."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)
