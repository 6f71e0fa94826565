"""Storage for an installation's accepted exception rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.ranking import number_rows
from stallwatch.operators.rules import RULE_FIELDS, null_fields, validate_rules
from stallwatch.sources.tables import Table


class RuleStore:
    """The tables of accepted ``rules`` and ``rejected`` drafts under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rules = Table(
            spark, f"{path}/rules", f"{schemas.RULE_SCHEMA}, draft_id bigint"
        )
        self.rejected = Table(
            spark,
            f"{path}/rejected_drafts",
            f"{schemas.RULE_DRAFT_SCHEMA}, null_fields array<string>",
        )

    def import_rules(self, rules: DataFrame) -> None:
        """Import an existing rule table, preserving its ids. Repeated imports add nothing."""
        validate_rules(rules)
        self.rules.write(
            rules.withColumn("draft_id", F.lit(None).cast("bigint")), name="import"
        )

    def load(self, drafts: DataFrame, strict: bool = False) -> None:
        """Append the valid drafts that are not yet stored, unmodified, assigning new ids in ``draft_id`` order.

        Drafts with a null field are rejected; in ``strict`` mode they fail the load before anything is written.
        """
        if strict:
            validate_rules(drafts, "draft_id")
        invalid_drafts = drafts.withColumn("null_fields", null_fields()).filter(
            F.size("null_fields") > 0
        )
        self.rejected.write(
            invalid_drafts.join(self.rejected.read(), "draft_id", "left_anti")
        )
        existing_rules = self.rules.read()
        last_id = existing_rules.agg(F.max("id")).first()[0] or 0
        new_rules = drafts.dropna(subset=RULE_FIELDS).join(
            existing_rules, "draft_id", "left_anti"
        )
        self.rules.write(number_rows(new_rules, ["draft_id"], "id", last_id + 1))
