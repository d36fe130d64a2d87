"""HR analyses over employee event rows (``staff_records``) and the daily all-string landing.

Departments are grouped exactly as stored, with NULL as one group, so joins back to
per-department aggregates use a NULL-safe key. Per-department figures are aggregated first
(partially, on every executor) and joined back, rather than computed in a window over the
department: the largest department then never has to fit in one task, and adaptive execution
can split its join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import default_output_root, fresh_folder, read_table
from strata.sources.tables import TableStore, with_strings


def _join_dept(rows: DataFrame, per_dept: DataFrame) -> DataFrame:
    d = per_dept.withColumnRenamed("department", "_dept")
    return rows.join(d, rows["department"].eqNullSafe(d["_dept"])).drop("_dept")


def department_salary_stats(staff: DataFrame) -> DataFrame:
    return staff.groupBy("department").agg(
        F.count_distinct("id").alias("employees"),
        F.count(F.lit(1)).alias("events"),
        F.sum("salary").alias("total_salary"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def department_salary_share(staff: DataFrame) -> DataFrame:
    totals = staff.groupBy("department").agg(F.sum("salary").alias("department_total"))
    rows = _join_dept(staff.select("id", "department", "event_date", "salary"), totals)
    share = F.when(F.col("department_total") != 0, F.col("salary").cast("double") / F.col("department_total").cast("double"))
    return rows.select("id", "department", "event_date", "salary", "department_total", share.alias("share"))


def latest_records(staff: DataFrame) -> DataFrame:
    """Each employee's latest record: greatest event date, then highest salary (NULL last)."""
    pick = F.max(F.struct("event_date", "salary", "department", "lastname", "firstname", "position"))
    return staff.groupBy("id").agg(pick.alias("_r")).select("id", "_r.*")


def salary_rank_in_department(staff: DataFrame) -> DataFrame:
    """Rank of each employee's latest salary in that record's department (descending, gaps on
    ties). Ranks are over one row per employee, not per event.

    A rank is one plus the number of the department's employees paid more, so it is computed
    from per (department, salary) counts - partially aggregated, one row per distinct salary -
    and joined back, instead of sorting a large department's employees in one task.
    """
    latest = latest_records(staff).where(F.col("salary").isNotNull())
    per = latest.groupBy("department", "salary").agg(F.count(F.lit(1)).alias("_n"))
    above = F.sum("_n").over(
        Window.partitionBy("department").orderBy(F.col("salary").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per.select(
        F.col("department").alias("_dept"), F.col("salary").alias("_salary"),
        (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"),
    )
    cond = latest["department"].eqNullSafe(ranks["_dept"]) & (latest["salary"] == ranks["_salary"])
    return latest.join(ranks, cond).select("id", "department", "salary", "rank")


def top_earners_per_department(staff: DataFrame) -> DataFrame:
    top = staff.groupBy("department").agg(F.max("salary").alias("_max"))
    rows = _join_dept(staff, top).where(F.col("salary") == F.col("_max"))
    return rows.select("id", "lastname", "department", "event_date", "salary")


def salary_vs_mean_label(staff: DataFrame) -> DataFrame:
    """Whether each salary reaches the mean, compared without division and so without rounding."""
    whole = staff.agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"))
    reaches = F.col("salary") * F.col("_n") >= F.col("_sum")
    label = F.when(F.col("salary").isNull(), F.lit(None)).when(reaches, "above").otherwise("below")
    return staff.crossJoin(F.broadcast(whole)).select("id", "event_date", "salary", label.alias("label"))


def salary_moving_average(staff: DataFrame, n: int = 3) -> DataFrame:
    """Mean of the non-null salaries in this record and up to ``n - 1`` before it, per
    employee, ordered by date then salary (NULL first); exact copies count once."""
    rows = staff.distinct()
    w = Window.partitionBy("id").orderBy("event_date", F.col("salary").asc_nulls_first()).rowsBetween(1 - n, 0)
    return rows.select("id", "event_date", "salary", F.avg(F.col("salary").cast("double")).over(w).alias("moving_avg"))


def salary_minmax_in_department(staff: DataFrame) -> DataFrame:
    bounds = staff.groupBy("department").agg(F.min("salary").alias("_lo"), F.max("salary").alias("_hi"))
    rows = _join_dept(staff.select("id", "department", "event_date", "salary"), bounds)
    scaled = F.when(F.col("_hi") != F.col("_lo"), (F.col("salary") - F.col("_lo")).cast("double") / (F.col("_hi") - F.col("_lo")).cast("double"))
    return rows.select("id", "department", "event_date", "salary", scaled.alias("scaled"))


def fill_missing_salary(staff: DataFrame, department_label: str = "Unknown") -> DataFrame:
    """Missing salaries take the mean of the present ones (2 decimals, halves away from zero);
    missing departments take a fixed label."""
    mean = staff.agg(F.round(F.sum("salary") / F.nullif(F.count("salary"), F.lit(0)), 2).alias("_mean"))
    salary_type = staff.schema["salary"].dataType.simpleString()
    return staff.crossJoin(F.broadcast(mean)).select(
        "id", "lastname", "firstname", "position",
        F.coalesce("department", F.lit(department_label)).alias("department"),
        "event_date",
        F.coalesce(F.col("salary"), F.col("_mean")).cast(salary_type).alias("salary"),
    )


def full_name(last: Column | str, first: Column | str) -> Column:
    """Last name, a space, first name; a missing part reads as empty text."""
    return F.concat_ws("", F.coalesce(F.col(last) if isinstance(last, str) else last, F.lit("")), F.lit(" "),
                       F.coalesce(F.col(first) if isinstance(first, str) else first, F.lit("")))


def staff_landing_rows(staff: DataFrame) -> DataFrame:
    rows = staff.select(
        F.col("id").alias("employee_id"),
        full_name("lastname", "firstname").alias("full_name"),
        "position", "department", "event_date", "salary",
    )
    return with_strings(rows)


def lowest_paid_busy(staff: DataFrame, min_projects: int = 3, k: int = 3) -> DataFrame:
    """The ``k`` lowest latest salaries among employees who worked on at least ``min_projects``
    distinct assignments (distinct non-null positions, the project stand-in)."""
    busy = staff.groupBy("id").agg(F.count_distinct("position").alias("projects")).where(F.col("projects") >= min_projects)
    latest = latest_records(staff.where(F.col("salary").isNotNull())).select("id", "lastname", "salary")
    return latest.join(busy, "id", "left_semi").join(busy, "id").orderBy("salary", "id").limit(k).select("id", "lastname", "projects", "salary")


# Jobs over a folder of input tables.


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_records")


def run_department_salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return department_salary_stats(_staff(spark, folder))


def run_department_salary_share(spark: SparkSession, folder: str) -> DataFrame:
    return department_salary_share(_staff(spark, folder))


def run_salary_rank_in_department(spark: SparkSession, folder: str) -> DataFrame:
    return salary_rank_in_department(_staff(spark, folder))


def run_top_earners_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return top_earners_per_department(_staff(spark, folder))


def run_salary_vs_mean_label(spark: SparkSession, folder: str) -> DataFrame:
    return salary_vs_mean_label(_staff(spark, folder))


def run_salary_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return salary_moving_average(_staff(spark, folder))


def run_salary_minmax_in_department(spark: SparkSession, folder: str) -> DataFrame:
    return salary_minmax_in_department(_staff(spark, folder))


def run_fill_missing_salary(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing_salary(_staff(spark, folder))


def run_land_staff_strings(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_folder(default_output_root(spark), "landing"))
    store.replace("landing.human_resources", staff_landing_rows(_staff(spark, folder)))
    return store.read("landing.human_resources")


def run_lowest_paid_busy(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_paid_busy(_staff(spark, folder))


# Reference SQL (DuckDB dialect).

DEPARTMENT_SALARY_STATS_SQL = """
SELECT department, count(DISTINCT id) AS employees, count(*) AS events, sum(salary) AS total_salary,
  avg(salary)::DOUBLE AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM staff_records GROUP BY department
"""

DEPARTMENT_SALARY_SHARE_SQL = """
SELECT id, department, event_date, salary, sum(salary) OVER (PARTITION BY department) AS department_total,
  CASE WHEN sum(salary) OVER (PARTITION BY department) <> 0
       THEN salary::DOUBLE / (sum(salary) OVER (PARTITION BY department))::DOUBLE END AS share
FROM staff_records
"""

SALARY_RANK_IN_DEPARTMENT_SQL = """
WITH latest AS (
  SELECT * FROM staff_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_date DESC, salary DESC NULLS LAST,
                                department DESC NULLS LAST, lastname DESC NULLS LAST,
                                firstname DESC NULLS LAST, position DESC NULLS LAST) = 1)
SELECT id, department, salary, CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC) AS INTEGER) AS rank
FROM latest WHERE salary IS NOT NULL
"""

TOP_EARNERS_PER_DEPARTMENT_SQL = """
SELECT id, lastname, department, event_date, salary FROM staff_records
QUALIFY salary = max(salary) OVER (PARTITION BY department)
"""

SALARY_VS_MEAN_LABEL_SQL = """
SELECT id, event_date, salary,
  CASE WHEN salary IS NULL THEN NULL WHEN salary >= (SELECT avg(salary) FROM staff_records) THEN 'above' ELSE 'below' END AS label
FROM staff_records
"""

SALARY_MOVING_AVERAGE_SQL = """
SELECT id, event_date, salary,
  avg(salary::DOUBLE) OVER (PARTITION BY id ORDER BY event_date, salary NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT DISTINCT * FROM staff_records)
"""

SALARY_MINMAX_IN_DEPARTMENT_SQL = """
SELECT id, department, event_date, salary,
  CASE WHEN max(salary) OVER w <> min(salary) OVER w
       THEN (salary - min(salary) OVER w)::DOUBLE / (max(salary) OVER w - min(salary) OVER w)::DOUBLE END AS scaled
FROM staff_records WINDOW w AS (PARTITION BY department)
"""

FILL_MISSING_SALARY_SQL = """
SELECT id, lastname, firstname, position, coalesce(department, 'Unknown') AS department, event_date,
  coalesce(salary, (SELECT ((2 * sum((salary * 100)::BIGINT) + count(salary)) // (2 * count(salary)))::DECIMAL(18, 0) * 0.01
                     FROM staff_records))::DECIMAL(12,2) AS salary
FROM staff_records
"""

LAND_STAFF_STRINGS_SQL = """
SELECT CAST(id AS VARCHAR) AS employee_id, coalesce(lastname, '') || ' ' || coalesce(firstname, '') AS full_name,
  position, department, strftime(event_date, '%Y-%m-%d') AS event_date, CAST(salary AS VARCHAR) AS salary
FROM staff_records
"""

LOWEST_PAID_BUSY_SQL = """
WITH busy AS (SELECT id, count(DISTINCT position) AS projects FROM staff_records GROUP BY id
              HAVING count(DISTINCT position) >= 3),
latest AS (SELECT * FROM staff_records WHERE salary IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_date DESC, salary DESC, department DESC NULLS LAST,
                                      lastname DESC NULLS LAST, firstname DESC NULLS LAST, position DESC NULLS LAST) = 1)
SELECT l.id, l.lastname, b.projects, l.salary FROM latest l JOIN busy b USING (id) ORDER BY l.salary, l.id LIMIT 3
"""
