"""Dispatch bank, broker and crypto payloads to their collectors, along with the lookup tables they need."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from worthline.collectors.bank import build_account_candidates
from worthline.collectors.broker import (
    build_cash_candidates,
    convert_mixed_currency_fetches,
    build_position_candidates,
)
from worthline.collectors.wallets import build_coin_candidates
from worthline.operators.fx import get_latest_rates
from worthline.operators.owners import with_owner_currency
from worthline.operators.prices import build_daily_price_lookup
from worthline.operators.relational import is_small, repartition_if_small
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch
from worthline.sources.wallet_bodies import CHAIN_KINDS, KINDS

# Join key from payloads to accounts. A fetch's owner may differ from the owner in the account registry.
ACCOUNT_OWNER_KEY = ["account_id", "owner_id"]

# Spark's default broadcast threshold. The account table is much larger in memory than on disk.
_ACCOUNT_BROADCAST_THRESHOLD_BYTES = 10 << 20


@dataclass(frozen=True)
class Collectors:
    """Transforms payloads from a table or a streaming micro-batch into candidate rows.

    `wallet_kinds` selects the wallet kinds to process.
    `admitted` is an optional allowlist of account/owner pairs with their `owner_currency`; other payloads are dropped.
    `convert_positions` converts portfolios that are not entirely in EUR to the owner's currency.
    `clustered` indicates that the payloads are concentrated in a few files, as they are for a single date, so they
    are repartitioned to parallelize JSON parsing.
    """

    inputs: Inputs
    scratch: Scratch
    wallet_kinds: Sequence[str] = KINDS
    admitted: DataFrame | None = None
    convert_positions: bool = False
    clustered: bool = False

    def candidates(self, feed: str, category: str, payloads: DataFrame) -> DataFrame:
        """Build candidate rows for a category's snapshot table from a feed's payloads."""
        fetches = repartition_if_small(payloads)
        if self.clustered and feed == "crypto" and self._has_few_senders():
            # Only the broadcast join needs a rebalance; with a larger allowlist, the join shuffles the payloads.
            fetches = payloads.hint("rebalance", "fetch_id").join(
                self.admitted.hint("broadcast"), ACCOUNT_OWNER_KEY
            )
        elif self.admitted is not None:
            fetches = fetches.join(self.admitted, ACCOUNT_OWNER_KEY)
        elif category != "stock":
            fetches = with_owner_currency(fetches, self.inputs.read("owner_configs"))

        match feed, category:
            case "bank", "bank":
                return build_account_candidates(fetches, self._rates())
            case "broker", "bank":
                return build_cash_candidates(fetches, self._rates())
            case "broker", "stock":
                return self._positions(fetches)
            case "crypto", "crypto":
                price_lookup = build_daily_price_lookup(
                    self.inputs.read("coin_quotes"), payloads, self.scratch
                )
                chain_lookups = (
                    self.inputs.read("chain_lookups")
                    if set(CHAIN_KINDS) & set(self.wallet_kinds)
                    else None
                )
                return build_coin_candidates(
                    fetches, price_lookup, chain_lookups, self.wallet_kinds
                )
        raise ValueError(f"The {feed} feed has nothing for the {category} table")

    def _has_few_senders(self) -> bool:
        return self.admitted is not None and is_small(
            self.admitted, _ACCOUNT_BROADCAST_THRESHOLD_BYTES
        )

    def _positions(self, fetches: DataFrame) -> DataFrame:
        positions = build_position_candidates(
            fetches, self.inputs.read("broker_products"), self._rates()
        )
        if not self.convert_positions:
            return positions
        return convert_mixed_currency_fetches(
            self.scratch.stage(positions),
            self.inputs.read("owner_configs"),
            self._rates(),
        )

    def _rates(self) -> DataFrame:
        return get_latest_rates(self.inputs.read("fx_rates"))
