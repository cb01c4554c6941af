"""Recover records from quarantined lines for reprocessing by the nightly run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.functions.json_repair import recover_records
from bizhours.operators import decoding
from bizhours.scratch import materialize_temporarily
from bizhours.sources import revisions
from bizhours.sources.dumps import write_dump
from bizhours.sources.tables import read_table, replace_table

SOURCES = ("businesses", "reviews")
_LINE_KEYS = ["source", "line_id"]


def replay_quarantine(
    spark: SparkSession, quarantine_path: str, output: str
) -> DataFrame:
    """Apply `recover_records` to a quarantine table produced by `quarantine_unusable_lines`.

    Records that now pass validation are published as JSON lines in `<output>/businesses` and
    `<output>/reviews`. Fully recovered lines are removed from quarantine; all others are left
    unchanged. Returns the ledger `<output>/records`: each record's `line`, its origin and the
    fields used by the reports. The ledger is written first and the quarantine last, so rerunning
    after an interruption at any point neither loses nor duplicates records.
    """
    quarantined = read_table(spark, quarantine_path)
    recover_udf = F.udf(recover_records, "array<string>", useArrow=True)
    extracted = quarantined.select(
        *_LINE_KEYS, F.posexplode(recover_udf("line")).alias("position", "line")
    )
    with materialize_temporarily(
        extracted.selectExpr(*_LINE_KEYS, "position + 1 AS object_no", "line")
    ) as candidates:
        validated = _screened(candidates)
        recovered = decoding.accepted(validated)
        if revisions.get_current_revisions(spark, output, "records"):
            recovered = recovered.unionByName(
                read_table(spark, f"{output}/records")
            ).distinct()
        ledger = replace_table(recovered, f"{output}/records")
        for source in SOURCES:
            records = ledger.filter(F.col("source") == source)
            write_dump(
                records, revisions.get_next_revision_path(spark, f"{output}/{source}")
            )

        fully_recovered = (
            validated.groupBy(*_LINE_KEYS)
            .agg(F.expr("count(reason) AS bad"))
            .filter("bad = 0")
        )
        replace_table(
            quarantined.join(fully_recovered, _LINE_KEYS, "anti"), quarantine_path
        )
    return ledger


def _screened(candidates: DataFrame) -> DataFrame:
    businesses = decoding.validate_business_lines(
        candidates.filter("source = 'businesses'")
    )
    reviews = decoding.validate_review_lines(candidates.filter("source = 'reviews'"))
    cool_votes = F.expr("try_variant_get(try_parse_json(line), '$.cool', 'double')")
    combined = businesses.unionByName(
        reviews.withColumn("cool", cool_votes), allowMissingColumns=True
    )
    return combined.select(
        *_LINE_KEYS, "object_no", "business_id", "postal_code", "cool", "line", "reason"
    )
