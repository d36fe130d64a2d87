"""Monthly posting of product sales, as one SQL procedure.

Lines are checked against the product master. Then the procedure goes through the months in order:
a month with enough valid lines enters the sales table, any other raises an error, which its handler logs, and
the next month goes on. Months that a run has logged are left alone by later runs, and a run that broke off is
taken up where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import default_output_root, fresh_folder, read_table
from strata.sources.tables import recreate_table

#: Share of a month's lines that must be valid for it to be posted.
LEAST_VALID = 0.95

TABLES = {
    "sales": "order_id BIGINT, line_number INT, product_id BIGINT, order_date DATE, quantity INT, unit_price DECIMAL(19,4), month_start DATE",
    "quarantine": "order_id BIGINT, line_number INT, product_id BIGINT, order_date DATE, quantity INT, unit_price DECIMAL(19,4), reason STRING, month_start DATE",
    "months": "month_start DATE, lines BIGINT, valid_lines BIGINT, posted BOOLEAN, revenue DECIMAL(38,4), error STRING",
}

POST_MONTHS = """
BEGIN
  INSERT INTO {db}.quarantine
    SELECT order_id, line_number, product_id, order_date, quantity, unit_price, reason, month_start FROM checked_lines
    WHERE reason IS NOT NULL AND month_start NOT IN (SELECT month_start FROM {db}.quarantine);
  FOR month AS
    SELECT c.month_start, c.lines, c.valid_lines, c.revenue, s.month_start IS NOT NULL AS entered
    FROM (SELECT month_start, count(*) AS lines, count_if(reason IS NULL) AS valid_lines,
                 CAST(sum(quantity * unit_price) FILTER (WHERE reason IS NULL) AS DECIMAL(38,4)) AS revenue
          FROM checked_lines GROUP BY month_start) c
    LEFT ANTI JOIN {db}.months m ON m.month_start = c.month_start
    LEFT JOIN (SELECT DISTINCT month_start FROM {db}.sales) s ON s.month_start = c.month_start
    ORDER BY c.month_start
  DO
    BEGIN
      DECLARE enough BOOLEAN;
      DECLARE EXIT HANDLER FOR SQLEXCEPTION
        INSERT INTO {db}.months VALUES (month.month_start, month.lines, month.valid_lines, false, NULL, 'too few valid lines');
      SET enough = (SELECT assert_true(month.valid_lines >= :least_valid * month.lines) IS NULL);
      INSERT INTO {db}.sales
        SELECT order_id, line_number, product_id, order_date, quantity, unit_price, month_start FROM checked_lines
        WHERE month_start = month.month_start AND reason IS NULL AND NOT month.entered;
      INSERT INTO {db}.months VALUES (month.month_start, month.lines, month.valid_lines, true, month.revenue, NULL);
    END;
  END FOR;
END
"""


def checked_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Different sales lines with their month, and what is wrong with them, if anything."""
    known = products.select("product_id", "sell_start", "sell_end", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("_known").isNull(), "unknown product")
        .when(F.col("order_date") < F.col("sell_start"), "before selling start")
        .when(F.col("order_date") > F.col("sell_end"), "after selling end")
        .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "no quantity or price")
    )
    lines = sales.distinct().join(known, "product_id", "left")
    return lines.select(*sales.columns, reason.alias("reason"), F.trunc("order_date", "month").alias("month_start"))


def create_posting_tables(spark: SparkSession, database: str, root: str) -> None:
    """Empty tables of sales, quarantined lines and logged months in ``database``, with files below ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, columns in TABLES.items():
        recreate_table(spark, f"{database}.{table}", columns, f"{root}/{table}")


def post_sales(sales: DataFrame, products: DataFrame, database: str, root: str, least_valid: float = LEAST_VALID) -> DataFrame:
    """Posts the months of ``sales`` that aren't logged yet; returns the log of all months."""
    spark = sales.sparkSession
    path = fresh_folder(root, "checked")
    # Stored by month, so that posting a month reads its lines alone.
    checked_lines(sales, products).repartition("month_start").write.partitionBy("month_start").parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("checked_lines")
    spark.sql(POST_MONTHS.format(db=database), args={"least_valid": least_valid})
    return spark.table(f"{database}.months")


def run_product_sales_posting(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(default_output_root(spark), "sales_posting")
    create_posting_tables(spark, "sales_posting", root)
    log = post_sales(read_table(spark, folder, "product_sales"), read_table(spark, folder, "products"), "sales_posting", root)
    return log.drop("error")


PRODUCT_SALES_POSTING_SQL = """
WITH l AS (SELECT date_trunc('month', order_date)::DATE AS month_start, quantity * unit_price AS amount,
    p.product_id IS NOT NULL AND order_date >= sell_start AND order_date <= coalesce(sell_end, order_date)
      AND quantity IS NOT NULL AND unit_price IS NOT NULL AS valid
  FROM (SELECT DISTINCT * FROM product_sales) s LEFT JOIN products p ON p.product_id = s.product_id),
m AS (SELECT month_start, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines, sum(amount) FILTER (WHERE valid) AS revenue FROM l GROUP BY 1)
SELECT month_start, lines, valid_lines, valid_lines >= 0.95 * lines AS posted, CASE WHEN valid_lines >= 0.95 * lines THEN revenue END AS revenue FROM m
"""
