"""Row cleaning: gaps become null, then unlabelled rows go, then copies, then denied columns.

The order matters. Rows that differ only in a denied column are different records, so copies
are found while those columns are still there.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import ArrayType, MapType, StructType

from colsieve.functions.cells import NULL_TEXT, column, content_digest, nullify_missing
from colsieve.operators.skew import with_group_totals
from colsieve.shared_folder import stage

# The identity given to the clean rows of a table that has none of its own.
ROW_DIGEST = "row_digest"


@dataclass(frozen=True)
class TableSpec:
    """The roles of a labelled table's columns. Names match exactly, in case too.

    Attributes:
        target: The column that holds the class.
        identity: Columns that together name a row and are never features. Without any, a clean
            row is named by a digest of its content.
        deny_list: Columns that give the label away or are of no use. Absent ones are ignored.
        categorical: Columns to treat as categories even if all their values are numbers.
        null_texts: Whole texts that stand for a gap.
    """

    target: str
    identity: Sequence[str] = ()
    deny_list: Sequence[str] = ()
    categorical: Sequence[str] = ()
    null_texts: Sequence[str] = (NULL_TEXT,)

    @property
    def key(self) -> list[str]:
        """The columns that name a clean row."""
        return list(self.identity) or [ROW_DIGEST]

    def data_columns(self, rows: DataFrame) -> list[str]:
        """All columns but the identity, in table order."""
        return [name for name in rows.columns if name not in self.key]

    def candidates(self, rows: DataFrame) -> list[str]:
        """The columns that may become features, in table order."""
        excluded = {self.target, *self.deny_list}
        return [name for name in self.data_columns(rows) if name not in excluded]

    def check(self, rows: DataFrame) -> None:
        """Refuse a table that these roles do not fit, before any job runs."""
        for name in (self.target, *self.identity):
            if name not in rows.columns:
                raise ValueError(f"{name!r} is not a column of the table")
        if self.target in (*self.deny_list, *self.identity):
            raise ValueError(
                f"target {self.target!r} is on the deny-list or part of the identity"
            )
        for field in rows.schema:
            if isinstance(field.dataType, (ArrayType, MapType, StructType)):
                raise ValueError(
                    f"column {field.name!r} is nested; flatten or drop it first"
                )


def normalize_nulls(
    rows: DataFrame, null_texts: Sequence[str] = (NULL_TEXT,)
) -> DataFrame:
    """Turn NaN, infinities and the given whole texts into null, in every column."""
    cells = [nullify_missing(field, null_texts) for field in rows.schema]
    return rows.select(cells).toDF(*rows.columns)


def drop_unlabelled(rows: DataFrame, target: str) -> DataFrame:
    """Drop the rows without a class. A label is never filled in."""
    return rows.filter(isnotnull(column(target)))


def drop_columns(rows: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the columns with exactly these names, where `DataFrame.drop` would ignore case."""
    return rows.select([column(name) for name in rows.columns if name not in names])


def drop_duplicate_rows(
    rows: DataFrame,
    identity: Sequence[str] = (),
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Of rows equal in all but their identity, keep the one with the lowest identity.

    Returns the identity and the `keep` columns, by default all. The others still tell rows apart,
    by their `content_digest`, as columns that are not returned do everywhere. Copies are merged
    within each task first, so a row with very many copies costs no more than any other.
    `count_as` names a column for how many rows each stands for.
    """
    content = [name for name in rows.columns if name not in identity]
    keep = content if keep is None else keep
    others = [name for name in content if name not in keep]
    if others:
        rows, content = rows.withColumn("_others", content_digest(others)), [
            *keep,
            "_others",
        ]
    merged = rows.groupBy([column(name) for name in content]).agg(
        _lowest(identity).alias("_identity"), count("*").alias("_copies")
    )
    copies = [col("_copies").alias(count_as)] if count_as else []
    return merged.select("_identity.*", *map(column, keep), *copies)


def clean_rows(
    raw: DataFrame,
    spec: TableSpec,
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """The labelled rows without copies, with gaps as null and values still readable.

    Returns the key and the `keep` columns: by default, all that are not denied.
    """
    spec.check(raw)
    if keep is None:
        keep = [name for name in spec.data_columns(raw) if name not in spec.deny_list]
    labelled = drop_unlabelled(normalize_nulls(raw, spec.null_texts), spec.target)
    if not spec.identity:
        labelled = labelled.withColumn(ROW_DIGEST, content_digest(raw.columns))
        keep = [ROW_DIGEST, *keep]
    return drop_duplicate_rows(labelled, spec.identity, keep, count_as)


def find_rejected_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that cleaning removes: their identity, a `reason` and the `kept_<identity>`.

    Only identities and content digests are shuffled, never the rows themselves.
    """
    spec.check(raw)
    if not spec.identity:
        raise ValueError(
            "rejected rows can only be listed for a table with an identity"
        )
    digest = content_digest(spec.data_columns(raw))
    digests = normalize_nulls(raw, spec.null_texts).select(
        struct(*map(column, spec.identity)).alias("row"),
        when(isnotnull(column(spec.target)), digest).alias("digest"),
    )
    digests = stage(digests, "digests")
    unlabelled = digests.filter(isnull("digest")).withColumn(
        "reason", lit("unlabelled")
    )
    labelled = digests.filter(isnotnull("digest"))
    totals = {"kept": F.min("row"), "copies": count("*")}
    duplicates = (
        with_group_totals(labelled, ["digest"], totals, col("row"), having="copies > 1")
        .filter(col("row") != col("kept"))
        .withColumn("reason", lit("duplicate"))
    )
    kept = [col("kept")[name].alias(f"kept_{name}") for name in spec.identity]
    rejected = duplicates.unionByName(unlabelled, allowMissingColumns=True)
    return rejected.select("row.*", "reason", *kept)


def _lowest(identity: Sequence[str]) -> Column:
    """Aggregate to the lowest identity, as a struct."""
    if len(identity) > 1:
        return F.min(struct(*map(column, identity)))
    # The minimum of a plain number fits a hash aggregate, while that of a struct needs a sort.
    return struct([F.min(column(name)).alias(name) for name in identity])
