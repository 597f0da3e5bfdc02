"""Render each owner's daily summary as an HTML message."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import to_cents
from worthline.operators.owners import is_flag_set, label_sql
from worthline.reports.summary import daily_summary, nest_summary
from worthline.sources.files import write_and_read
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import resolve_output_folder

# Message templates and icons. The format must match the messages already in owners' chats: every currency
# is shown with a euro sign and nothing is escaped.
HEADING = "<b>📊 Daily Summary</b>\n"
TOTAL_LINE = "%s <b>%s: </b> €%s"
LABEL_LINE = "%s <b>%s:</b> €%s"
CHANGE_LINE = "%s €%s (%s%%)\n"
LINK_LINE = '🔗 <a href="%s">Open Dashboard</a>'
TOTAL_UP, TOTAL_DOWN = "💰", "📉"
CHANGE_UP, CHANGE_DOWN = "▲", "🔻"
CATEGORY_ICONS = {"bank": "🏦", "stock": "📈", "crypto": "🪙"}


def render_messages(summary: DataFrame, configs: DataFrame) -> DataFrame:
    """Render one `message` for each owner in the summary who has `send_summary` enabled."""
    records = nest_summary(summary).join(
        configs.filter(is_flag_set("send_summary")), "owner_id"
    )
    labels = {category: F.expr(label_sql(category)) for category in CATEGORY_ICONS}
    change = F.col("total_change")
    total_icon = F.when(change < 0, TOTAL_DOWN).otherwise(TOTAL_UP)
    message = F.concat_ws(
        "\n",
        F.lit(HEADING),
        _format_amount_line(
            TOTAL_LINE, total_icon, F.expr(label_sql("total")), F.col("total_today")
        ),
        _format_change_line(change, F.col("total_yesterday")),
        # Deduplicate labels shared by several categories, keeping the first occurrence.
        F.transform(
            F.array_distinct(F.array(*labels.values())),
            lambda label: _format_label_section(label, labels),
        ),
        F.when(F.col("report_url") != "", F.format_string(LINK_LINE, "report_url")),
    )
    return records.select("owner_id", message.alias("message"))


def summary_message(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary messages to an outbox, without sending them, and return them."""
    messages = render_messages(
        daily_summary(spark, data_dir), Inputs(spark, data_dir).read("owner_configs")
    )
    return write_and_read(messages, resolve_output_folder(spark, output_dir, "outbox"))


def _format_label_section(label: Column, labels: dict[str, Column]) -> Column:
    """Format a label's amount and change lines with its last category's icon, or return null if it has no holdings."""
    entry = F.get(F.filter("categories", lambda category: category["name"] == label), 0)
    icon = F.coalesce(
        *[
            F.when(labels[name] == label, icon)
            for name, icon in reversed(CATEGORY_ICONS.items())
        ]
    )
    lines = [
        _format_amount_line(LABEL_LINE, icon, label, entry["today"]),
        _format_change_line(entry["change"], entry["yesterday"]),
    ]
    return F.when(entry.isNotNull(), F.concat_ws("\n", *lines))


def _format_amount_line(
    template: str, icon: Column, label: Column, amount: Column
) -> Column:
    signed_amount = F.concat(
        F.when(amount < 0, "-").otherwise(""), _format_whole_units(amount)
    )
    return F.format_string(template, icon, F.translate(label, ",", "."), signed_amount)


def _format_change_line(change: Column, previous: Column) -> Column:
    # A single division of whole numbers keeps .5 ties exact, so floating-point error cannot change how they round.
    basis_points = F.when(
        previous > 0, F.try_divide(to_cents(change) * 10_000, to_cents(previous))
    ).otherwise(0.0)
    abs_pct = F.translate(
        F.format_number(F.rint(F.abs(basis_points)) / 100, 2), ",", ""
    )
    signed_pct = F.concat(F.when(basis_points < 0, "-").otherwise("+"), abs_pct)
    icon = F.when(change < 0, CHANGE_DOWN).otherwise(CHANGE_UP)
    return F.format_string(CHANGE_LINE, icon, _format_whole_units(change), signed_pct)


def _format_whole_units(amount: Column) -> Column:
    """Format the absolute amount as an integer, rounded half to even, with dots as thousands separators."""
    return F.translate(F.format_number(F.abs(amount), 0), ",", ".")
