"""Market basket analysis: association rules, holdout evaluation and product affinity."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import affinity, customers, itemsets, rules
from tillroll.operators.batches import materialise_locally
from tillroll.operators.evaluation import Holdout, evaluate_cumulative_holdout
from tillroll.plans.derived import store_rules
from tillroll.plans.reporting import recommendation_results
from tillroll.queries.workspace import (
    create_lake,
    create_reporter,
    resolve_output_folder,
)
from tillroll.reports.evaluation import evaluation_text
from tillroll.reports.recommendations import recommendation_text, rule_table
from tillroll.sources.exported import ExportedTables
from tillroll.sources.report_folders import publish_batch_reports


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each batch's recommendation report and return its association rules."""
    return create_reporter(spark, data_dir, output_dir).recommendations()


def recommendation_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each batch's rules as numbered fixed-width lines."""
    lines = rule_table(
        *recommendation_results(ExportedTables(spark, data_dir).transactions())
    ).numbered()
    files = {"rules.txt": lines.select("batch_id", "line_text")}
    publish_batch_reports(
        spark, resolve_output_folder(spark, output_dir, "rule-tables"), files
    )
    return lines


def recommendation_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each batch's recommendation report as numbered lines."""
    return recommendation_text(
        *recommendation_results(ExportedTables(spark, data_dir).transactions())
    ).numbered()


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket statistics per batch, with the reason rules were or were not generated."""
    return rules.basket_profile(ExportedTables(spark, data_dir).transactions())


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each product, per batch."""
    return rules.product_order_counts(ExportedTables(spark, data_dir).transactions())


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each product pair, per batch, with no threshold applied."""
    return rules.pair_counts(ExportedTables(spark, data_dir).transactions())


def trained_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each batch's association rules by product ID and return the stored rules."""
    return store_rules(
        create_lake(spark), ExportedTables(spark, data_dir).transactions()
    )


def all_history_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules trained on all batches combined, with their lift."""
    return rules.train_pooled_rules(ExportedTables(spark, data_dir).transactions())


def top_rules_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product and batch."""
    transactions = ExportedTables(spark, data_dir).transactions()
    return rules.frequently_bought_together(
        rules.train_rules(transactions), transactions
    )


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products per customer and batch, using that batch's rules."""
    transactions = ExportedTables(spark, data_dir).transactions()
    return rules.recommend_to_customers(rules.train_rules(transactions), transactions)


def rule_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules retained, added and dropped between consecutive batches."""
    transactions = ExportedTables(spark, data_dir).transactions()
    return rules.rule_turnover(rules.train_rules(transactions), transactions)


def holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each batch's evaluation report and return its hit rate."""
    return create_reporter(spark, data_dir, output_dir).evaluation()


def evaluation_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each batch's evaluation report as numbered lines."""
    return evaluation_text(
        materialise_locally(_load_holdout(spark, data_dir).summary())
    ).numbered()


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's test count, hit count and hit rate on the following batch."""
    return _load_holdout(spark, data_dir).by_rule()


def holdout_test_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule A -> B and holdout order containing A, flagged as a hit if it also contains B."""
    return _load_holdout(spark, data_dir).instances()


def holdout_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit rate across all batches for a grid of pair count and confidence thresholds."""
    return _load_holdout(spark, data_dir).sweep()


def customer_level_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's hit rate, counting a hit when the consequent is in any of the customer's orders."""
    return _load_holdout(spark, data_dir).by_customer()


def cumulative_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's hit rate using rules trained on all earlier successful batches."""
    tables = ExportedTables(spark, data_dir)
    return evaluate_cumulative_holdout(tables.transactions(), tables.registry())


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least 0.1% support. Pruning bounds the number of counters, so counts are exact."""
    return itemsets.frequent_pairs(ExportedTables(spark, data_dir).transactions())


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size, treating each order as a basket."""
    return itemsets.frequent_itemsets(ExportedTables(spark, data_dir).transactions())


def multi_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with a multi-product antecedent and a single consequent."""
    return itemsets.multi_product_rules(frequent_itemsets(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with similar buyer sets. Some pairs may be missed, but Jaccard similarities are exact."""
    return affinity.similar_products(ExportedTables(spark, data_dir).transactions())


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to its connected component in the graph of bidirectional rules."""
    return affinity.affinity_groups(ExportedTables(spark, data_dir).transactions())


def follow_up_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products bought in a later week by at least five, and at least 10%, of another product's buyers."""
    return customers.follow_up_purchases(ExportedTables(spark, data_dir).transactions())


def _load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    tables = ExportedTables(spark, data_dir)
    return Holdout(tables.transactions(), tables.registry())
