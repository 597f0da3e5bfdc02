"""Registry of all jobs that require only a directory of input tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from worthline.audits import (
    balances,
    bank_feed,
    broker_feed,
    coverage,
    fetches,
    snapshots,
    wallet_feed,
)
from worthline.models import (
    account_purposes,
    asset_identity,
    cash_forecast,
    segments,
    spam_tokens,
)
from worthline.plans import (
    bootstrap,
    collect,
    compaction,
    conversion,
    daily,
    households,
    notices,
    quarantine,
    routing,
    stored_totals,
    validation,
)
from worthline.reports import (
    connections,
    gains,
    message,
    net_worth,
    performance,
    popularity,
    portfolio,
    prices,
    risk,
    summary,
    totals,
    trades,
)
from worthline.sources import config_files, rate_files

Job = Callable[[SparkSession, str], DataFrame]

_ALL_JOBS = (
    bootstrap.warehouse_bootstrap,
    collect.bank_collect,
    collect.broker_positions_collect,
    collect.broker_collect_converted,
    collect.broker_cash_collect,
    collect.exchange_wallet_collect,
    collect.evm_wallet_collect,
    collect.solana_wallet_collect,
    collect.cosmos_wallet_collect,
    collect.pool_collect,
    compaction.snapshot_compaction,
    conversion.fx_convert_columns,
    conversion.broker_currency_gate,
    conversion.history_rebase,
    daily.daily_run,
    daily.daily_run_restart,
    households.household_datasets,
    notices.failure_notices,
    quarantine.fetch_quarantine,
    routing.account_routing,
    routing.source_expansion,
    stored_totals.totals_incremental_refresh,
    validation.config_validate,
    config_files.config_file_import,
    rate_files.rate_file_import,
    connections.linked_owner_groups,
    connections.joint_account_shares,
    connections.pool_quote_routes,
    connections.page_chain_walk,
    gains.realised_gains,
    message.summary_message,
    net_worth.net_worth_history,
    net_worth.net_worth_carried,
    net_worth.net_worth_trend,
    net_worth.month_end_rollup,
    net_worth.net_worth_percentiles,
    performance.change_attribution,
    performance.time_weighted_return,
    performance.money_weighted_return,
    popularity.asset_league,
    popularity.co_held_assets,
    popularity.distinct_holders,
    popularity.similar_portfolios,
    portfolio.current_holdings,
    portfolio.top_holdings,
    portfolio.top_movers,
    portfolio.currency_exposure,
    portfolio.unrealised_gains,
    portfolio.portfolio_stats,
    portfolio.crypto_mark_to_market,
    prices.fx_cross_rates,
    prices.quote_extract,
    prices.coin_return_correlation,
    risk.value_at_risk,
    summary.daily_summary,
    summary.summary_record,
    totals.total_view,
    totals.totals_range,
    trades.holding_intervals,
    trades.position_changes,
    trades.own_transfer_matches,
    balances.balance_outliers,
    bank_feed.bank_account_audit,
    bank_feed.fx_conversion_counts,
    broker_feed.broker_entries_pivot,
    broker_feed.intraday_leftovers,
    coverage.missing_collections,
    coverage.unresolved_lookups,
    fetches.collection_report,
    fetches.refetch_list,
    snapshots.snapshot_key_audit,
    snapshots.snapshot_gaps,
    snapshots.mixed_currency_totals,
    snapshots.account_renames,
    wallet_feed.token_filter_audit,
    wallet_feed.token_amounts_exact,
    wallet_feed.frequent_tokens,
    wallet_feed.payload_field_drift,
    account_purposes.account_purpose_groups,
    asset_identity.asset_identity_resolution,
    cash_forecast.cash_forecast,
    segments.owner_segments,
    spam_tokens.spam_token_model,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
