"""Distribution of harvest grades relative to the bonus tiers."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.grades import QUALITY_TIERS, grade
from grainbook.operators.frames import summarize
from grainbook.plans.production.yearly import CROP_YEAR_KEY
from grainbook.sources.schemas import HARVESTS
from grainbook.sources.tables import Source, read_table

PERCENTILES = (10, 50, 90)


def grade_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute three grade percentiles and the number of harvests reaching each bonus tier, per crop and year.

    Percentiles are derived from a histogram. Grades have fewer than 200,000 possible values and typically a few
    hundred, so counts per grade are as compact and mergeable as a quantile sketch, with no approximation error.
    """
    graded = read_table(spark, source, HARVESTS).withColumn("grade", grade())
    histogram = summarize(
        graded,
        ["crop_type_id", "year(harvest_date) AS harvest_year", "grade"],
        "count(grade) AS loads",
    ).filter("loads > 0")
    cumulative = histogram.selectExpr(
        "*",
        "sum(loads) OVER (PARTITION BY crop_type_id, harvest_year ORDER BY grade) AS loads_so_far",
        "sum(loads) OVER (PARTITION BY crop_type_id, harvest_year) AS all_loads",
    )
    return summarize(
        cumulative,
        CROP_YEAR_KEY,
        "sum(loads) AS graded_count",
        *(
            f"sum(if(grade >= {tier}, loads, 0)) AS from_{tier}"
            for tier in sorted(QUALITY_TIERS)
        ),
        *(
            f"min(grade) FILTER (WHERE 100 * loads_so_far >= {pct} * all_loads) AS p{pct}"
            for pct in PERCENTILES
        ),
    )
