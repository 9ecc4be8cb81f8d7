"""Field and word frequencies: tables exported as delimited text, and the short messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import whitespace_words
from cartwheel.operators.ranking import top_k
from cartwheel.operators.rows import render_delimited, row_tokens, tokens_of_lines
from cartwheel.tables import Retail, read_table


def token_frequency(lines: DataFrame, sep: str = "\t", k: int | None = None, col: str = "value") -> DataFrame:
    """Frequency of every ``sep``-separated field value of text lines (empty fields kept, case
    kept), most frequent first; ties in code-point order of the token."""
    return top_k(tokens_of_lines(lines, sep, col), k, [F.col("frequency").desc(), "token"])


def save_token_counts(counts: DataFrame, path: str) -> None:
    """Save counts as text lines ``token<TAB>frequency``, most frequent first."""
    (counts.orderBy(F.col("frequency").desc(), "token")
     .select(F.concat_ws("\t", "token", F.col("frequency").cast("string")).alias("value"))
     .write.mode("errorifexists").text(path))


def customer_field_frequency(customers: DataFrame) -> DataFrame:
    """Every tab-separated field value of the customer records rendered as text, with its count.

    Each row becomes one line of its nine columns joined by a tab, null as 'null'; the lines are
    split back on the tab and the values counted over all columns together.
    """
    return token_frequency(render_delimited(customers, "\t", "null"), "\t")


CUSTOMER_FIELD_FREQUENCY_SQL = """
WITH lines AS (
  SELECT concat_ws(chr(9), coalesce(CAST(customer_id AS VARCHAR), 'null'), coalesce(customer_fname, 'null'),
                   coalesce(customer_lname, 'null'), coalesce(customer_email, 'null'),
                   coalesce(customer_password, 'null'), coalesce(customer_street, 'null'),
                   coalesce(customer_city, 'null'), coalesce(customer_state, 'null'),
                   coalesce(customer_zipcode, 'null')) AS line
  FROM customers)
SELECT token, count(*) AS frequency
FROM (SELECT unnest(string_split(line, chr(9))) AS token FROM lines)
GROUP BY token ORDER BY frequency DESC, token
"""


def order_line_top_tokens(items: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent tab-separated field values of the order lines rendered as text
    (ids and quantity plain, money with two decimals); ties to the smaller token.

    The tokens are taken from the fields directly (``row_tokens``), which equals rendering each
    line and splitting it on the tab."""
    counts = row_tokens(items, "\t", "null").groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(counts, k, [F.col("frequency").desc(), "token"])


ORDER_LINE_TOP_TOKENS_SQL = """
WITH lines AS (
  SELECT concat_ws(chr(9), CAST(order_item_id AS VARCHAR), CAST(order_item_order_id AS VARCHAR),
                   CAST(order_item_product_id AS VARCHAR), CAST(order_item_quantity AS VARCHAR),
                   CAST(order_item_subtotal AS VARCHAR), CAST(order_item_product_price AS VARCHAR)) AS line
  FROM order_items)
SELECT token, count(*) AS frequency
FROM (SELECT unnest(string_split(line, chr(9))) AS token FROM lines)
GROUP BY token ORDER BY frequency DESC, token LIMIT 5
"""


def message_words(messages: DataFrame) -> DataFrame:
    """One row per word occurrence of the non-null messages: maximal runs of characters that are
    not ASCII white space, case, punctuation and Unicode kept."""
    return (messages.where(F.col("tweet").isNotNull())
            .select(F.explode(whitespace_words("tweet")).alias("word")))


def message_word_frequency(messages: DataFrame) -> DataFrame:
    """Word counts over all short messages (repeated messages count again)."""
    return message_words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


MESSAGE_WORD_FREQUENCY_SQL = """
SELECT word, count(*) AS frequency
FROM (SELECT unnest(regexp_split_to_array(tweet, '[ \\t\\n\\x0B\\f\\r]+')) AS word
      FROM messages WHERE tweet IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def approx_top_message_words(messages: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent message words with their counts.

    The counts are exact: a hash aggregate with a map-side partial step costs one row per
    distinct word and task before the shuffle, and the top k is taken without a global sort, so
    exact answers cost no more than a sketch here and carry no estimation error.
    """
    return top_k(message_word_frequency(messages), k, [F.col("frequency").desc(), "word"])


def save_customer_field_frequency(customers: DataFrame, path: str) -> DataFrame:
    """Count the customer field values, save them as text at ``path``, return the counts."""
    counts = customer_field_frequency(customers)
    save_token_counts(counts, path)
    return counts


def customer_field_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    from cartwheel.session import work_dir
    return save_customer_field_frequency(Retail.load(spark, folder).customers,
                                         work_dir(spark, "customer_field_frequency"))


def order_line_top_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_top_tokens(Retail.load(spark, folder).items)


def message_word_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return message_word_frequency(read_table(spark, folder, "messages"))


def approx_top_message_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_message_words(read_table(spark, folder, "messages"))
