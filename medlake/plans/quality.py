"""Integrity and schema checks over staged tables.

Checks return their findings as rows: duplicated natural keys, orphan
foreign keys, and rule violations per column.  All of them are grouped
aggregates or anti-joins, so they scale with the table and never bring
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from medlake.operators.joins import anti_join


def key_text(columns: Sequence[str]) -> Column:
    """Key parts joined with ``|`` (numbers in decimal)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def _all_present(columns: Sequence[str]) -> Column:
    test = F.lit(True)
    for c in columns:
        test = test & F.col(c).isNotNull()
    return test


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table, natural-key values held by two or more rows; keys with a NULL part skipped."""
    out = None
    for name, (df, keys) in tables.items():
        found = (df.where(_all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1)
                   .select(F.lit(name).alias("table_name"), key_text(keys).alias("key_value"), "n"))
        out = found if out is None else out.unionByName(found)
    return out


@dataclass
class Relation:
    """Fact columns that must refer to a row of a dimension."""
    name: str
    fact: DataFrame
    fact_keys: Sequence[str]
    dim: DataFrame
    dim_keys: Sequence[str]


def orphan_keys(relations: Sequence[Relation]) -> DataFrame:
    """Per relation, fact key values with no dimension row, and how many fact rows carry them.

    Fact rows are first counted per key (a partial aggregate), so the
    anti-join sees one row per distinct key.  A key with a NULL part passes.
    """
    out = None
    for r in relations:
        counted = (r.fact.where(_all_present(r.fact_keys)).groupBy(*r.fact_keys)
                         .agg(F.count(F.lit(1)).alias("n")))
        dim = r.dim.select(*r.dim_keys).distinct()
        missing = anti_join(counted, dim, list(zip(r.fact_keys, r.dim_keys)))
        found = missing.select(F.lit(r.name).alias("relation"),
                               key_text(r.fact_keys).alias("key_value"), "n")
        out = found if out is None else out.unionByName(found)
    return out


@dataclass
class ColumnRule:
    """Declared type and constraints of one column."""
    name: str
    data_type: DataType | str
    not_null: bool = False
    max_length: int | None = None
    value_range: tuple[float, float] | None = None


@dataclass
class DeclaredSchema:
    columns: list[ColumnRule] = field(default_factory=list)

    def struct(self) -> StructType:
        from pyspark.sql.types import StructField, _parse_datatype_string
        return StructType([StructField(c.name, c.data_type if isinstance(c.data_type, DataType)
                                       else _parse_datatype_string(c.data_type))
                           for c in self.columns])


def conform(df: DataFrame, schema: DeclaredSchema) -> tuple[DataFrame, DataFrame]:
    """The table aligned to the declared columns, and its violations per column and rule.

    Columns absent from the table are added as NULL of the declared type
    and reported under rule ``absent`` with every row counted.  NULL never
    breaks a length or range rule.  Rows are neither dropped nor changed.
    """
    present = set(df.columns)
    declared = schema.struct()
    aligned = df.select(*[(F.col(f.name) if f.name in present else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in declared.fields])
    checks: list[tuple[str, str, Column]] = []
    for c in schema.columns:
        col = F.col(c.name)
        if c.name not in present:
            checks.append((c.name, "absent", F.lit(True)))
            continue
        if c.not_null:
            checks.append((c.name, "not_null", col.isNull()))
        if c.max_length is not None:
            checks.append((c.name, "max_length", F.length(col.cast("string")) > c.max_length))
        if c.value_range is not None:
            lo, hi = c.value_range
            checks.append((c.name, "range", (col < lo) | (col > hi)))
    counts = aligned.agg(*[F.sum(F.coalesce(test, F.lit(False)).cast("long")).alias(f"c{i}")
                           for i, (_, _, test) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                              F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("violations"))
                     for i, (name, rule, _) in enumerate(checks)])
    report = counts.select(F.explode(rows).alias("r")).select("r.*")
    return aligned, report
