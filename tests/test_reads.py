"""How often jobs read and shuffle the polls."""

from pyspark.sql import functions as F

from helpers import data_dir
from portmeter.operators import accounting as acc
from portmeter.operators import groups, polls, repair
from portmeter.plans.common import Inputs
from portmeter.sources.tables import Tables
from portmeter.streaming import runs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numeric_values_look_for_copies_after_the_shuffle(spark):
    plan = plan_of(polls.numeric_values(Tables(spark, data_dir("sf0.001")).poll_values))
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_dropping_failed_polls_looks_for_copies_after_the_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    above, below = plan_of(polls.drop_failed_polls(t.poll_values, t.poll_outcomes)).split("REPARTITION_BY_NUM")
    # Copies are dropped above the only shuffle of values; below it, failed runs are taken out first.
    assert "HashAggregate" in above and "Exchange hash" not in above.removesuffix(above.splitlines()[-1])
    assert "Aggregate" not in below[: below.index("Join")]


def test_port_state_follows_from_one_reading_of_the_ledger(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    assert plan_of(acc.fold_state(i.t.port_state, i.ledger())).count("poll_values.parquet") == 1


def test_samples_and_rejects_come_from_one_shuffle_of_counters(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    plan = plan_of(polls.judged_port_runs(i.t.poll_values, i.t.poll_outcomes, i.port_bindings))
    assert "FullOuter" not in plan and "Exchange" not in plan[: plan.index("REPARTITION_BY")].rsplit("\n", 1)[0]


def test_counters_stay_in_place_while_failed_runs_are_looked_up(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "1")  # as for tables too large to be sent to every task
    try:
        plan = plan_of(polls.without_failed_runs(i.t.poll_values, i.t.poll_outcomes))
        many = plan_of(polls.without_failed_runs(i.t.poll_values, i.t.poll_outcomes, few=0))
        samples = plan_of(i.samples())
    finally:
        spark.conf.set(threshold, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in many
    assert "LeftAnti" in samples and not any("SortMergeJoin" in line and "LeftAnti" in line for line in samples.splitlines())


def test_ledgers_with_and_without_late_samples_share_one_shuffle(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    ledgers = acc.port_ledger(repair.both_histories(i.samples()), i.inventory, i.t.port_state)
    plan = plan_of(repair.compared_ledgers(ledgers, acc.LEDGER_COLUMNS))
    assert plan.count("poll_values.parquet") == 1 and plan.count("REPARTITION_BY") == 1
    assert "Exchange" not in plan[: plan.rindex("Window")].replace("BroadcastExchange", "")


def test_group_load_computes_the_port_ledger_once(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    members = groups.group_members(i.inventory, i.t.contracts)
    load = groups.group_load(spark, i.deltas(), members, groups.opening_deltas(i.t.port_state))
    assert "poll_values.parquet" not in plan_of(load)  # what is left of the ledger is stored


def test_landing_rows_are_stored_without_a_shuffle(spark):
    batch = Tables(spark, data_dir("sf0.001")).poll_values.withColumn("_feed", F.lit("poll_values"))
    assert "Exchange" not in plan_of(runs.feed_rows(batch, "poll_values"))
