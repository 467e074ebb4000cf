"""Time-use survey report.

How do the daily hours spent on primary needs, work and other activities differ
by working status, sex and age band? The raw survey is one wide row per
respondent with one column of minutes per activity code. Columns are grouped by
code prefix, summed per respondent, labelled, and averaged per group, all in
one Catalyst plan: the per-respondent sums are computed before the
de-duplicating shuffle so that only seven narrow columns cross the network.

Run as a job: ``python -m quarry.plans.survey <input.csv|input.parquet>``.
"""

from __future__ import annotations

import re
import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import table_path

# Activity-code prefixes of the three groups, in precedence order: a column
# joins the first group with a prefix it starts with.
PRIMARY_PREFIXES = ["t01", "t03", "t11", "t1801", "t1803"]
WORK_PREFIXES = ["t05", "t1805"]
OTHER_PREFIXES = ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18"]

GROUPS = [("primary", PRIMARY_PREFIXES), ("work", WORK_PREFIXES), ("other", OTHER_PREFIXES)]
ACTIVITY = re.compile(r"^t[0-9]+$")

# Age bands as (label, low, high) with inclusive bounds, checked in order; ages
# outside every band (and a missing age) are "elder".
AGE_BANDS = [("young", 3.0, 23.0), ("active", 23.0, 55.0)]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("working", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()), T.StructField("primaryNeeds", T.DoubleType()),
    T.StructField("work", T.DoubleType()), T.StructField("other", T.DoubleType()),
])


def classify_column_names(columns: list[str], groups=GROUPS) -> dict[str, list[str]]:
    """Split activity column names into groups by prefix; earlier groups win."""
    out: dict[str, list[str]] = {name: [] for name, _ in groups}
    for col in columns:
        if not ACTIVITY.match(col):
            continue
        for name, prefixes in groups:
            if any(col.startswith(p) for p in prefixes):
                out[name].append(col)
                break
    return out


def survey_schema(header: list[str]) -> T.StructType:
    """First column string, every other column double, none taken from the values."""
    fields = [T.StructField(header[0], T.StringType(), True)]
    fields += [T.StructField(h, T.DoubleType(), True) for h in header[1:]]
    return T.StructType(fields)


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide survey from CSV (with header) or parquet.

    The schema comes from the column names. A text cell that is not a number fails the
    read, also in columns and rows that the caller goes on to leave out.
    """
    if path.lower().endswith(".csv") or path.lower().endswith(".csv/"):
        header = spark.read.text(path).first()[0].split(",")
        texts = T.StructType([T.StructField(name, T.StringType()) for name in header])
        raw = spark.read.schema(texts).option("header", True).option("mode", "FAILFAST").csv(path)
    else:
        raw = spark.read.parquet(path)
    schema = survey_schema(raw.columns)
    return only_numbers(raw).select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def only_numbers(raw: DataFrame) -> DataFrame:
    """``raw``, failing on a text cell after the first column that is not a number.

    The check is a filter on all text columns, so no later projection can skip it.
    """
    texts = [F.col(f"`{name}`") for name, kind in raw.dtypes[1:] if kind == "string"]
    if not texts:
        return raw
    wrong = F.coalesce(*[F.when(text.try_cast("double").isNull(), text) for text in texts])
    return raw.where(F.when(wrong.isNotNull(), F.raise_error(F.concat(F.lit("not a number: "), wrong)).cast("boolean"))
                     .otherwise(F.lit(True)))


def _balanced_sum(cols: list[Column]) -> Column:
    """Sum many columns as a balanced tree (shallow expression trees codegen better)."""
    if not cols:
        return F.lit(0.0)
    while len(cols) > 1:
        cols = [cols[i] + cols[i + 1] if i + 1 < len(cols) else cols[i] for i in range(0, len(cols), 2)]
    return cols[0]


def group_hours(columns: list[str]) -> Column:
    """Summed minutes of the columns (a null cell counts 0) in hours."""
    return _balanced_sum([F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in columns]) / 60.0


def working_label(telfs: Column) -> Column:
    return F.when((telfs >= 1) & (telfs < 3), "working").otherwise("not working")


def sex_label(tesex: Column) -> Column:
    return F.when(tesex == 1, "male").otherwise("female")


def age_label(teage: Column, bands=AGE_BANDS) -> Column:
    expr = None
    for label, low, high in bands:
        cond = (teage >= low) & (teage <= high) if expr is None else (teage > low) & (teage <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("elder")


def usage_summary(survey: DataFrame, id_col: str | None = "tucaseid") -> DataFrame:
    """Per-respondent hours by group with labels, for respondents with telfs <= 4.

    Respondents repeated under the same id count once; the group sums are
    computed first so the de-duplication shuffles only the summary columns.
    """
    groups = classify_column_names(survey.columns)
    cols = []
    if id_col:
        cols.append(F.col(id_col))
    cols += [
        working_label(F.col("telfs")).alias("working"),
        sex_label(F.col("tesex")).alias("sex"),
        age_label(F.col("teage")).alias("age"),
        group_hours(groups["primary"]).alias("primaryNeeds"),
        group_hours(groups["work"]).alias("work"),
        group_hours(groups["other"]).alias("other"),
    ]
    summary = survey.where(F.col("telfs") <= 4).select(*cols)
    if id_col:
        # repeated respondents are identical rows, so their summaries are too
        summary = summary.distinct()
    return summary


def usage_grouped(summary: DataFrame) -> DataFrame:
    """Mean hours per (working, sex, age), rounded half away from zero to 1 place."""
    return (summary.groupBy("working", "sex", "age")
            .agg(F.round(F.avg("primaryNeeds"), 1).alias("primaryNeeds"),
                 F.round(F.avg("work"), 1).alias("work"),
                 F.round(F.avg("other"), 1).alias("other"))
            .orderBy("working", "sex", "age"))


REPORT_SQL_TEMPLATE = """
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM {view}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def usage_grouped_sql(spark: SparkSession, summary: DataFrame, view_name: str) -> DataFrame:
    """The grouped report through SQL text over a view with the caller's name."""
    if not re.match(r"^[A-Za-z_][A-Za-z0-9_]*$", view_name):
        raise ValueError(f"not a plain view name: {view_name!r}")
    summary.createOrReplaceTempView(view_name)
    return spark.sql(REPORT_SQL_TEMPLATE.format(view=view_name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check a table against a record type: every field present with its exact type.

    A missing or mistyped column raises instead of being cast; extra columns
    are dropped and the fields are put in record order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise TypeError("; ".join(problems))
    return df.select([F.col(f.name) for f in schema.fields])


def usage_grouped_typed(summary: DataFrame) -> DataFrame:
    """The grouped report with its input and output conformed to the summary record."""
    return conform(usage_grouped(conform(summary, SUMMARY_SCHEMA)), SUMMARY_SCHEMA)


# ---------------------------------------------------------------- jobs

def survey_summary(spark: SparkSession, base: str) -> DataFrame:
    return usage_summary(read_survey(spark, table_path(base, "time_use")))


def survey_report(spark: SparkSession, base: str) -> DataFrame:
    return usage_grouped(usage_summary(read_survey(spark, table_path(base, "time_use"))))


def survey_report_sql(spark: SparkSession, base: str, view_name: str = "respondent_hours") -> DataFrame:
    summary = usage_summary(read_survey(spark, table_path(base, "time_use")))
    return usage_grouped_sql(spark, summary, view_name)


def survey_report_typed(spark: SparkSession, base: str) -> DataFrame:
    return usage_grouped_typed(usage_summary(read_survey(spark, table_path(base, "time_use"))))


def classify_columns(spark: SparkSession, base: str) -> DataFrame:
    """One row per activity column with the group it joins (driver-side metadata)."""
    columns = read_survey(spark, table_path(base, "time_use")).columns
    groups = classify_column_names(columns)
    rows = [(c, g) for g, cols in groups.items() for c in cols]
    return spark.createDataFrame(rows, "column_name string, grp string")


# DuckDB statement giving the per-respondent summary over a view named time_use.
SURVEY_SUMMARY_SQL = r"""
SELECT DISTINCT tucaseid,
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage >= 3 AND teage <= 23 THEN 'young'
       WHEN teage > 23 AND teage <= 55 THEN 'active' ELSE 'elder' END AS age,
  COALESCE(list_sum(list_value(*COLUMNS('^t(01|03|11|1801|1803)[0-9]*$'))), 0) / 60.0 AS primaryNeeds,
  COALESCE(list_sum(list_value(*COLUMNS('^t(05|1805)[0-9]*$'))), 0) / 60.0 AS work,
  COALESCE(list_sum(list_value(*COLUMNS('^t(0[246789][0-9]*|1[023456][0-9]*|18|180|180[0246789][0-9]*|18[1-9][0-9]*)$'))), 0) / 60.0 AS other
FROM time_use
WHERE telfs <= 4
"""

# DuckDB statement giving the grouped report over a view named time_use.
SURVEY_REPORT_SQL = f"""
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM ({SURVEY_SUMMARY_SQL}) s
GROUP BY working, sex, age
ORDER BY working, sex, age
"""

# DuckDB statement listing the activity columns of time_use with their group.
CLASSIFY_COLUMNS_SQL = r"""
SELECT column_name,
  CASE WHEN regexp_matches(column_name, '^t(01|03|11|1801|1803)') THEN 'primary'
       WHEN regexp_matches(column_name, '^t(05|1805)') THEN 'work'
       ELSE 'other' END AS grp
FROM (DESCRIBE time_use)
WHERE regexp_matches(column_name, '^t[0-9]+$')
  AND regexp_matches(column_name, '^t(01|03|11|1801|1803|05|1805|02|04|06|07|08|09|10|12|13|14|15|16|18)')
"""


def main(argv: list[str]) -> int:
    from quarry.session import build_session
    if len(argv) != 1:
        print("usage: python -m quarry.plans.survey <input.csv|input.parquet>", file=sys.stderr)
        return 2
    spark = build_session(app_name="survey-report")
    report = usage_grouped(usage_summary(read_survey(spark, argv[0])))
    report.show(report.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
