"""Scoped monthly statistics and the change on the previous available year.

A scope is a labelled predicate over the port-call fact (a state, a region,
a municipality, a port, or every row).  Scopes may overlap: a row counts in
every scope whose predicate it meets.

To keep the shuffle small at any data size, rows are first aggregated at the
grain of the columns the scopes look at (plus year and month), with mergeable
partial sums.  Only those few rows are then exploded into scope labels and
re-aggregated, so overlapping scopes never multiply the input rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR = "ano_inicio_operacao"
MONTH = "mes_inicio_operacao"


@dataclass(frozen=True)
class Scope:
    """A labelled scope: ``column == value`` compared exactly, or every row."""

    label: str
    column: str | None = None
    value: str | None = None

    def predicate(self) -> Column:
        if self.column is None:
            return F.lit(True)
        return F.col(self.column) == F.lit(self.value)


# The report's default scopes: the state of Ceará, the Nordeste region and
# the whole country.
DEFAULT_SCOPES = (
    Scope("Ceará", "sguf", "CE"),
    Scope("Nordeste", "regiao_geografica", "Nordeste"),
    Scope("Brasil"),
)
DEFAULT_YEARS = (2021, 2023)


def scoped_totals(
    fact: DataFrame,
    scopes: Sequence[Scope],
    by: Sequence[str] = (YEAR, MONTH),
    sums: Iterable[str] = (),
    counts: Iterable[str] = (),
    label: str = "localidade",
) -> DataFrame:
    """Row counts, sums and non-NULL counts per scope label and ``by`` columns.

    Output columns: ``label``, ``by``..., ``rows``, ``sum_<c>`` for ``sums``
    and ``n_<c>`` for ``sums`` and ``counts``.
    """
    if len({s.label for s in scopes}) < len(scopes):
        raise ValueError("every scope needs a label of its own")
    sums = list(sums)
    counts = list(dict.fromkeys([*sums, *counts]))
    scope_cols = sorted({s.column for s in scopes if s.column is not None})
    grain = [*scope_cols, *by]
    partial = fact.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(f"sum_{c}") for c in sums],
        *[F.count(c).alias(f"n_{c}") for c in counts],
    )
    labels = F.array_compact(
        F.array(*[F.when(s.predicate(), F.lit(s.label)) for s in scopes])
    )
    exploded = partial.select(F.explode(labels).alias(label), *by, *partial.columns[len(grain):])
    return exploded.groupBy(label, *by).agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in sums],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in counts],
    )


def mean_of(total: str, n: str) -> Column:
    """Mean from an exact sum and a count, as a double; NULL when the count is 0."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def previous_available(value: str, partition: Sequence[str], order: str = YEAR) -> Column:
    """``value`` of the latest earlier ``order`` in the same partition, else NULL."""
    w = Window.partitionBy(*partition).orderBy(order)
    return F.lag(F.col(value)).over(w)


def monthly_report(
    fact: DataFrame,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    years: Sequence[int] | None = DEFAULT_YEARS,
) -> DataFrame:
    """Monthly berthings, change on the previous available year and mean times.

    Rows without an operation year are ignored.  The change compares a month
    with the same month of the latest earlier year that has rows for the
    scope, whatever that year is; the year filter is applied only after the
    change is computed, so hidden years still serve as the comparison.
    """
    totals = scoped_totals(
        fact.where(F.col(YEAR).isNotNull()),
        scopes,
        sums=["tempo_espera_atracacao", "tempo_atracado"],
    )
    report = totals.select(
        F.col("localidade"),
        F.col("rows").cast("bigint").alias("numero_de_atracacoes"),
        (F.col("rows") - previous_available("rows", ["localidade", MONTH]))
        .cast("bigint")
        .alias("variacao_num_atracacao_ano_anterior"),
        mean_of("sum_tempo_espera_atracacao", "n_tempo_espera_atracacao").alias(
            "tempo_medio_de_espera"
        ),
        mean_of("sum_tempo_atracado", "n_tempo_atracado").alias("tempo_medio_atracado"),
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
    )
    if years is not None:
        report = report.where(F.col(YEAR).isin(list(years)))
    return report
