from pyspark.sql import functions as F

from tillwise.operators import propensity
from tillwise.plans import analytics, star
from tillwise.sources import tables


def test_held_out_customers_are_ranked_better_than_chance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    mart = star.customer_mart_rows(spark, root)
    as_of = mart.agg(F.max("sales_date")).scalar()
    train = propensity.training_set(mart, tables.read_shoppers(spark, root), as_of)
    _, auc = propensity.fit_and_evaluate(train)
    assert auc > 0.7


def test_every_customer_gets_a_probability(spark, small):
    scores = analytics.repeat_purchase_propensity_job(spark, small)
    assert scores.count() == tables.read_shoppers(spark, small).count()
    assert scores.where("propensity IS NULL OR propensity < 0 OR propensity > 1").count() == 0


def test_sales_by_day_give_the_same_features(spark, small):
    mart, shoppers = star.customer_mart_rows(spark, small), tables.read_shoppers(spark, small)
    as_of = F.lit("2024-06-30").cast("date")
    days = propensity.customer_days(mart)
    assert days.count() < mart.count()
    by_line, by_day = (propensity.training_set(rows, shoppers, as_of) for rows in (mart, days))
    assert by_line.exceptAll(by_day).isEmpty() and by_day.exceptAll(by_line).isEmpty()
