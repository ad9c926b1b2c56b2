"""Finding people whose names are written almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, ReportConfig
from hourglass.functions.text import fold
from hourglass.operators.ledger import hr_matches_by_name


def _shortened(name: Column, deletions: int) -> Column:
    """Hashes of a name and of all that is left of it after deleting up to ``deletions`` characters."""
    reached = every = F.array(name)
    for _ in range(deletions):
        reached = F.array_distinct(
            F.flatten(
                F.transform(
                    reached,
                    lambda n: F.transform(
                        F.when(F.length(n) > 0, F.sequence(F.lit(1), F.length(n))).otherwise(F.array().cast("array<int>")),
                        lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.length(n))),
                    ),
                )
            )
        )
        every = F.concat(every, reached)
    return F.array_distinct(F.transform(every, lambda n: F.xxhash64(n)))


def similar_texts(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """All pairs of a text ``a`` of ``left`` and a text ``b`` of ``right`` at most ``max_edits`` single-character edits apart.

    Two such texts have a form in common that is left after deleting at most that many
    characters from each. They meet on a hash of it, then the exact distance decides, so
    only texts that nearly agree are ever compared. The number of forms grows with the
    length of a text to the power of ``max_edits``; it suits names and codes. Forms are
    many times the texts, which size estimates do not see, so neither side is broadcast.
    """
    l = left.select("a").distinct().withColumn("_form", F.explode(_shortened(F.col("a"), max_edits)))
    r = right.select("b").distinct().withColumn("_form", F.explode(_shortened(F.col("b"), max_edits)))
    met = l.join(r.hint("merge"), "_form").select("a", "b").distinct()
    return met.withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= max_edits)


def _full_name() -> Column:
    parts = [F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "") for c in ("first_name", "last_name")]
    return F.concat(parts[0], F.lit(" "), parts[1])


def unmatched_provider_candidates(
    current: DataFrame, contacts: DataFrame, employees: DataFrame, max_edits: int = 2, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """HR records that may belong to providers whose name matches none exactly.

    Such providers count as direct staff whatever their job, so a misspelt supervisor
    enters the report. One row per provider and record with names at most ``max_edits``
    edits apart; ``would_exclude`` tells whether the record's position would take the
    provider out of the report.
    """
    providers = contacts.join(current.select(F.col("provider_id").alias("contact_id")), "contact_id", "left_semi")
    known = hr_matches_by_name(employees, config)
    unmatched = (
        providers.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .join(known, (fold("first_name") == F.col("_e_first")) & (fold("last_name") == F.col("_e_last")), "left_anti")
        .select("contact_id", _full_name().alias("a"))
    )
    records = employees.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select("employee_id", "position", _full_name().alias("b"))
    titles = [t.lower().rstrip(" ") for t in config.supervisor_positions]
    return (
        similar_texts(unmatched, records, max_edits)
        .join(unmatched, "a")
        .join(records, "b")
        .select("contact_id", "employee_id", "edits", "position", F.coalesce(fold("position").isin(*titles), F.lit(False)).alias("would_exclude"))
    )
