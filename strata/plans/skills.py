"""A skills database built from employee events: employees, skills and who is certified in what.

The tables live in Spark's catalog, so columns have defaults and can be added later. A position
named in an event stands for a skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import check_constraint
from strata.operators.warehouse import assign_identity, last_delivery
from strata.session import cut_lineage, default_output_root, fresh_folder, read_table
from strata.sources.tables import insert_columns, recreate_table

#: Ids of skills: the first, the step between them, and the last that the table accepts.
FIRST_SKILL, SKILL_STEP, LAST_SKILL = 100, 10, 220


def build_skill_tables(events: DataFrame, database: str, root: str) -> DataFrame:
    """Creates the tables of ``database`` anew, with files below ``root``; returns certifications.

    Skills are numbered in the order of their names; those beyond the id range are rejected with
    their certifications and listed in ``rejected_skill`` and ``rejected_certified``. An employee's
    title is its latest known position, or the column's default.
    """
    spark = events.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {
        "employee": "id BIGINT, firstname STRING, lastname STRING, title STRING DEFAULT 'None title'",
        "skill": "skill_id BIGINT, skill_name STRING",
        "certified": "employee_id BIGINT, skill_id BIGINT, certified_date DATE",
        "rejected_skill": "skill_id BIGINT, skill_name STRING",
        "rejected_certified": "employee_id BIGINT, skill_id BIGINT, certified_date DATE",
    }
    for table, columns in tables.items():
        recreate_table(spark, f"{database}.{table}", columns, f"{root}/{table}")
    spark.sql(f"ALTER TABLE {database}.skill ADD COLUMNS (skill_description STRING)")

    # A position names a skill even if only events without an employee have it.
    names = events.select(F.col("position").alias("skill_name")).where("skill_name IS NOT NULL").distinct()
    events = events.where(F.col("id").isNotNull())
    latest = last_delivery(events.select("id", "firstname", "lastname", "event_date"), "id", "event_date")
    named = events.where(F.col("position").isNotNull())
    titles = last_delivery(named.select("id", F.col("position").alias("title"), "event_date"), "id", "event_date")
    employees = cut_lineage(latest.drop("event_date").join(titles.drop("event_date"), "id", "left"))
    insert_columns(employees.where("title IS NOT NULL"), f"{database}.employee")
    insert_columns(employees.where("title IS NULL").drop("title"), f"{database}.employee")

    first = named.groupBy(F.col("id").alias("employee_id"), F.col("position").alias("skill_name")).agg(
        F.min("event_date").alias("certified_date")
    )
    skills = assign_identity(names, ["skill_name"], "skill_id", FIRST_SKILL, SKILL_STEP)
    in_range = F.col("skill_id").between(FIRST_SKILL, LAST_SKILL)
    certified = first.join(skills, "skill_name").select("employee_id", "skill_id", "certified_date")
    for table, rows in (("skill", skills), ("certified", certified)):
        insert_columns(rows.where(in_range), f"{database}.{table}")
        insert_columns(check_constraint(rows, in_range), f"{database}.rejected_{table}")
    return spark.table(f"{database}.certified").join(spark.table(f"{database}.skill"), "skill_id").select(
        "employee_id", "skill_id", "skill_name", "certified_date"
    )


def run_hr_skill_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(default_output_root(spark), "hr_skills")
    return build_skill_tables(read_table(spark, folder, "staff_records"), "hr_skills", root)


HR_SKILL_TABLES_SQL = """
WITH skills AS (SELECT position AS skill_name, 90 + 10 * row_number() OVER (ORDER BY position) AS skill_id
                FROM (SELECT DISTINCT position FROM staff_records WHERE position IS NOT NULL))
SELECT id AS employee_id, skill_id, skill_name, min(event_date) AS certified_date
FROM staff_records JOIN skills ON position = skill_name WHERE skill_id <= 220 GROUP BY ALL
"""
