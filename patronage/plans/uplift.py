"""What e-mail campaigns earned beyond what comparable customers spent without them.

Customers are comparable when they ordered equally often in the year before a
campaign.  Looking at every customer for every campaign would take customers times
campaigns rows.  Instead campaigns are numbered by send time, and each order says
from which campaign on it counts and from which it no longer does.  A running sum
gives a customer's habit where something changes; how many customers have each habit
at a campaign is a running sum of those changes over all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.sources.ingest import FULFILLED_STATUSES, clean_email_events_from, current_orders_from
from patronage.sources.tables import read_table

CUSTOMER = "master_customer_id"
HABIT_DAYS = 365
SPEND_DAYS = 30
# This many orders in the year before and more are one habit.
TOP_HABIT = 5


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {n} DAYS")


def numbered(email_campaign: DataFrame) -> DataFrame:
    """Campaigns with their ``position`` from 0 by send time."""
    # one row per campaign, so this window stays small
    return email_campaign.select(
        "campaign_id", "send_ts", (F.row_number().over(Window.orderBy("send_ts", "campaign_id")) - 1).alias("position"))


def with_campaigns_sent(df: DataFrame, email_campaign: DataFrame, instants: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``instants``, how many campaigns were sent until then.

    That number is also the position of the first campaign sent later.
    """
    first, last = email_campaign.agg(F.min(F.to_date("send_ts")), F.max(F.to_date("send_ts"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    sent = email_campaign.groupBy(F.to_date("send_ts").alias("_day")).agg(F.collect_list("send_ts").alias("_sent"))
    days = email_campaign.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("_day"))
    size = F.coalesce(F.size("_sent"), F.lit(0))
    # one row per day between the first and the last campaign
    calendar = days.join(sent, "_day", "left").select(
        "_day", "_sent", (F.sum(size).over(Window.orderBy("_day")) - size).alias("_before"))
    for name, instant in instants.items():
        today = F.size(F.filter(F.coalesce("_sent", F.array().cast("array<timestamp_ntz>")), lambda at: at <= F.col("_at")))
        df = (df.withColumn("_at", instant)
              .withColumn("_day", F.least(F.greatest(F.to_date("_at"), first), last))
              .join(calendar, "_day")
              .withColumn(name, (F.col("_before") + today).cast("int"))
              .drop("_at", "_day", "_sent", "_before"))
    return df


def customer_moments(orders: DataFrame, delivered: DataFrame, email_campaign: DataFrame) -> DataFrame:
    """Per customer and campaign position where anything happens: ``change`` of the orders
    that count for the habit, ``spend`` after the campaign, and whether it was ``received``."""
    placed = with_campaigns_sent(orders, email_campaign, {
        "counts_from": F.col("order_ts"),
        "counts_until": F.col("order_ts") + _days(HABIT_DAYS),
        "earned_from": F.col("order_ts") - _days(SPEND_DAYS),
    }).where("earned_from < counts_until")  # others count for no campaign
    # an order becomes a row for each campaign sent in the days before it, so few orders make much work:
    # they are spread over all tasks, however little they take themselves
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(tasks, CUSTOMER, "order_ts")

    def moment(position: Column, change: Column, spend: Column) -> Column:
        return F.struct(position.cast("int").alias("position"), change.alias("change"), spend.alias("spend"))

    nothing = F.lit(0).cast("decimal(18,2)")
    total = F.coalesce("order_total", nothing).cast("decimal(18,2)")
    # campaigns sent in the days before the order, the last of them just before counts_from
    earned = F.when(F.col("earned_from") < F.col("counts_from"),
                    F.sequence(F.col("earned_from"), F.col("counts_from") - 1)).otherwise(F.array().cast("array<int>"))
    moments = F.concat(
        F.array(moment(F.col("counts_from"), F.lit(1), nothing), moment(F.col("counts_until"), F.lit(-1), nothing)),
        F.transform(earned, lambda position: moment(position, F.lit(0), total)))
    ordered = placed.select(CUSTOMER, F.inline(moments)).withColumn("received", F.lit(False))
    received = delivered.join(numbered(email_campaign), "campaign_id").select(
        CUSTOMER, "position", F.lit(0).alias("change"), nothing.alias("spend"), F.lit(True).alias("received"))
    return ordered.unionByName(received).groupBy(CUSTOMER, "position").agg(
        F.sum("change").alias("change"), F.sum("spend").alias("spend"), F.max("received").alias("received"))


def campaign_uplift_from(current_orders: DataFrame, clean_email: DataFrame, email_campaign: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Recipients, their revenue and the revenue expected of them, for every campaign.

    Expected is what customers of the same habit who did not receive the campaign
    spent on average.  Recipients whose habit nobody else has are left out.
    ``customers`` holds each customer to look at once.
    """
    orders = current_orders.where(F.col("order_status").isin(*FULFILLED_STATUSES) & F.col(CUSTOMER).isNotNull())
    delivered = clean_email.where((F.col("event_type") == "delivered") & F.col(CUSTOMER).isNotNull())
    moments = customer_moments(orders.select(CUSTOMER, "order_ts", "order_total"),
                               delivered.select(CUSTOMER, "campaign_id"), email_campaign)

    # at most one row per campaign for any customer
    in_time = Window.partitionBy(CUSTOMER).orderBy("position")
    habits = moments.join(customers, CUSTOMER, "left_semi").withColumn(
        "habit", F.least(F.sum("change").over(in_time), F.lit(TOP_HABIT)).cast("int")
    ).withColumn("habit_before", F.lag("habit", 1, 0).over(in_time))
    nothing, got = F.lit(0).cast("decimal(18,2)"), F.col("received")
    entry = F.struct(F.col("habit"), F.lit(1).alias("customers"), got.cast("int").alias("recipients"),
                     F.when(got, F.col("spend")).otherwise(nothing).alias("revenue"),
                     F.when(got, nothing).otherwise(F.col("spend")).alias("others_revenue"))
    leaving = F.struct(F.col("habit_before").alias("habit"), F.lit(-1).alias("customers"), F.lit(0).alias("recipients"),
                       nothing.alias("revenue"), nothing.alias("others_revenue"))
    cells = habits.select("position", F.inline(F.array(entry, leaving))).groupBy("position", "habit").agg(
        *[F.sum(c).alias(c) for c in ("customers", "recipients", "revenue", "others_revenue")])

    # before anything happens, all customers have habit 0
    at_start = F.when(F.col("habit") == 0, customers.agg(F.count(F.lit(1))).scalar()).otherwise(F.lit(0))
    with_habit = F.sum("customers").over(Window.partitionBy("habit").orderBy("position")) + at_start
    expected = F.col("recipients") * F.col("others_revenue").cast("double") / F.col("others")
    earned = (
        cells.withColumn("others", with_habit - F.col("recipients"))
        .where((F.col("recipients") > 0) & (F.col("others") > 0))
        .groupBy("position")
        .agg(F.sum("recipients").alias("recipients"), F.sum("revenue").alias("revenue"), F.sum(expected).alias("expected"))
        .join(numbered(email_campaign), "position").drop("send_ts")
    )
    return email_campaign.select("campaign_id", "campaign_name").join(earned, "campaign_id", "left").select(
        "campaign_id", "campaign_name",
        F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("expected", F.lit(0.0)).alias("expected_revenue"),
    )


def campaign_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each e-mail campaign earned, beside what comparable customers spent without it."""
    campaigns = read_table(spark, base_dir, "email_campaign")
    return campaign_uplift_from(
        current_orders_from(read_table(spark, base_dir, "order_header")),
        clean_email_events_from(read_table(spark, base_dir, "email_event"), campaigns), campaigns,
        read_table(spark, base_dir, "customer_contact").select(CUSTOMER).distinct())
