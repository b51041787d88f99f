"""Order lifecycle: customer payment, courier pickup and delivery confirmation.

State transitions are one-way, so three commands determine an order's state: its first valid
payment, the first valid pickup after that, and the first valid delivery after that. Each is a
minimum, which Spark partially aggregates before the shuffle. The state seen by any other command
is derived by comparing its timestamp with these three. An order's commands are never collected in
a single task, so a client retrying one command costs no more than the same number of distinct commands.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from tillworks.functions.checks import accepted, first_failure
from tillworks.functions.json_values import (
    as_text,
    is_absent_or_empty,
    positive_integer,
    with_parsed_body,
)
from tillworks.functions.money import amount_due
from tillworks.functions.wallets import (
    ZERO_ADDRESS,
    normalize_courier_address,
    is_address,
    to_stored_address,
    wallet,
)
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.schemas import (
    COMMAND_KINDS,
    COMPLETE,
    CREATED,
    DELIVER,
    PAY,
    PENDING,
    PICK_UP,
)
from tillworks.session import materialize
from tillworks.sources.tables import Shop

# Error messages the shop returns for rejected commands.
MISSING_ORDER_ID = "Missing order id."
INVALID_ORDER_ID = "Invalid order id."
MISSING_ADDRESS = "Missing address."
INVALID_ADDRESS = "Invalid address."
MISSING_KEYS = "Missing keys."
MISSING_PASSPHRASE = "Missing passphrase."
INVALID_CREDENTIALS = "Invalid credentials."
PAYMENT_REFUSED = "Insufficient funds."
ALREADY_PAID = "Transfer already complete."
NOT_PAID = "Transfer not complete."
INVALID_CUSTOMER_ACCOUNT = "Invalid customer account."
COURIER_NOT_ASSIGNED = "Delivery not complete."
ALREADY_ENDED = "Pickup already complete."

# Order state columns. version counts the applied commands; changed_by and changed_at identify the latest.
STATE_COLUMNS = [
    "status",
    "due",
    "customer_address",
    "courier_address",
    "paid",
    "ended",
    "amount",
    "version",
    "changed_by",
    "changed_at",
]

_BODY_SCHEMA = (
    "struct<id: variant, address: variant, keys: variant, passphrase: variant>"
)


def parse_commands(
    commands_df: DataFrame, kinds: tuple[str, ...] = COMMAND_KINDS
) -> DataFrame:
    """Parse and deduplicate commands of the given kinds, validating the fields in each body.

    ``field_fault`` is the error message for a missing or malformed field other than the id. ``wallet``
    is the courier's address for a pickup, and the signer's otherwise. Wallet keys are dropped.
    """
    parsed_df = with_parsed_body(
        commands_df.where(col("kind").isin(*kinds)), _BODY_SCHEMA
    )
    is_pickup = col("kind") == PICK_UP
    order_id = col("json.id")
    address = col("json.address")
    address_error = first_failure(
        (is_absent_or_empty(address), MISSING_ADDRESS),
        (~is_address(as_text(address)), INVALID_ADDRESS),
    )
    signature_error = first_failure(
        (is_absent_or_empty(col("json.keys")), MISSING_KEYS),
        (is_absent_or_empty(col("json.passphrase")), MISSING_PASSPHRASE),
        (col("signer").isNull(), INVALID_CREDENTIALS),
    )
    return parsed_df.select(
        "command_id",
        "ts",
        "kind",
        "email",
        order_id.isNotNull().alias("has_id"),
        positive_integer(order_id).alias("order_id"),
        when(is_pickup, address_error).otherwise(signature_error).alias("field_fault"),
        wallet(when(is_pickup, as_text(address)).otherwise(col("signer"))).alias(
            "wallet"
        ),
    ).distinct()


def validate_commands(commands_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Validate each parsed command's id, order status and fields independently against the stored orders."""
    statuses_df = orders_df.select(col("id").alias("order_id"), "status")
    message = _request_error(col("status")).alias("message")
    return commands_df.join(statuses_df, "order_id", "left").select(
        "command_id", "kind", "order_id", message
    )


def build_order_states(shop: Shop) -> DataFrame:
    """Build the state of every stored order. An order without an escrow is unpaid and has no customer address."""
    return shop.shop_orders.join(shop.escrows, "contract", "left").select(
        col("id").alias("order_id"),
        "status",
        amount_due("price").alias("due"),
        wallet("customer_address").alias("customer_address"),
        normalize_courier_address("courier_address").alias("courier_address"),
        coalesce("paid", lit(False)).alias("paid"),
        coalesce("ended", lit(False)).alias("ended"),
        coalesce("amount", lit(0)).alias("amount"),
        lit(0).alias("version"),
        lit(None).cast("bigint").alias("changed_by"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
    )


class Replay:
    """Apply parsed commands, ordered by ts and command_id, to the initial order ``states``."""

    def __init__(self, commands_df: DataFrame, states: DataFrame):
        self._columns = commands_df.columns
        step = struct("ts", "command_id", "wallet", "email")
        self._commands = materialize(
            skew_join(commands_df, states, "order_id"), compact=True
        ).withColumn("step", step)

    @cached_property
    def milestones(self) -> DataFrame:
        """One row per changed order, with its initial state and accepted pay, pick_up and deliver commands.

        Each of the three is null or a struct of the command's ts, command_id, wallet and email.
        """
        payments_df, pickups_df, deliveries_df = (
            self._viable.where(col("kind") == kind) for kind in COMMAND_KINDS
        )
        first_payment_df = payments_df.groupBy("order_id").agg(F.min("step").alias(PAY))
        pickups_df = skew_join(pickups_df, first_payment_df, "order_id").where(
            _is_paid()
        )
        first_pickup_df = pickups_df.groupBy("order_id").agg(
            F.min("step").alias(PICK_UP)
        )
        is_in_transit = (col("status") == PENDING) | _previously_accepted(PICK_UP)
        deliveries_df = skew_join(
            skew_join(deliveries_df, first_payment_df, "order_id"),
            first_pickup_df,
            "order_id",
        )
        deliveries_df = deliveries_df.where(
            is_in_transit & _is_paid() & _courier_address().isNotNull()
        )

        valid_df = union_by_name(
            *(
                df.select("order_id", *STATE_COLUMNS, "kind", "step")
                for df in (payments_df, pickups_df, deliveries_df)
            )
        )
        first_steps = (
            F.min(when(col("kind") == kind, col("step"))).alias(kind)
            for kind in COMMAND_KINDS
        )
        return materialize(
            valid_df.groupBy("order_id", *STATE_COLUMNS).agg(*first_steps), compact=True
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every command with its error message (null if accepted) and the resulting order status.

        Accepted payments also include ``amount``, and accepted pickups include ``courier_address``.
        """
        has_ended = col("ended") | _previously_accepted(DELIVER)
        wallet_mismatch = ~col("wallet").eqNullSafe(col("customer_address"))
        escrow_errors = {
            PAY: first_failure(
                (wallet_mismatch, PAYMENT_REFUSED),
                (_is_paid(), ALREADY_PAID),
                (has_ended | col("due").isNull(), PAYMENT_REFUSED),
            ),
            PICK_UP: first_failure((~_is_paid(), NOT_PAID), (has_ended, ALREADY_ENDED)),
            DELIVER: first_failure(
                (wallet_mismatch, INVALID_CUSTOMER_ACCOUNT),
                (~_is_paid(), NOT_PAID),
                (_courier_address().isNull(), COURIER_NOT_ASSIGNED),
                (has_ended, ALREADY_ENDED),
            ),
        }
        escrow_error = first_failure(
            *((col("kind") == kind, error) for kind, error in escrow_errors.items())
        )
        message = coalesce(
            _request_error(
                derive_status(
                    _previously_accepted(PICK_UP), _previously_accepted(DELIVER)
                )
            ),
            escrow_error,
        )
        step, kind = col("step"), col("kind")
        return (
            self._with_milestones(self._commands)
            .withColumn("message", message)
            .select(
                "command_id",
                "ts",
                "kind",
                "email",
                "order_id",
                "message",
                derive_status(col(PICK_UP) <= step, col(DELIVER) <= step).alias(
                    "status_after"
                ),
                when(accepted() & (kind == PAY), col("due")).alias("amount"),
                when(accepted() & (kind == PICK_UP), col("wallet")).alias(
                    "courier_address"
                ),
            )
        )

    @property
    def changed_states(self) -> DataFrame:
        """The final state of every order with at least one accepted command."""
        paid, picked_up, delivered = (col(kind).isNotNull() for kind in COMMAND_KINDS)
        latest_step = coalesce(DELIVER, PICK_UP, PAY)
        updates = {
            "status": derive_status(picked_up, delivered),
            "courier_address": _courier_address(picked_up),
            "paid": col("paid") | paid,
            "ended": col("ended") | delivered,
            "amount": when(paid, col("due")).otherwise(col("amount")),
            "version": col("version")
            + paid.cast("int")
            + picked_up.cast("int")
            + delivered.cast("int"),
            "changed_by": latest_step["command_id"],
            "changed_at": latest_step["ts"],
        }
        return self.milestones.withColumns(updates).select("order_id", *STATE_COLUMNS)

    @property
    def contenders(self) -> DataFrame:
        """Commands that are accepted, or could be if an earlier command arrives late.

        A late-arriving command can only move a milestone earlier, so any command that follows the
        accepted command of the same kind is permanently rejected.
        """
        is_superseded = first_failure(
            *(
                (col("kind") == kind, _previously_accepted(kind))
                for kind in COMMAND_KINDS
            )
        )
        return (
            self._with_milestones(self._viable)
            .where(~is_superseded)
            .select(*self._columns)
        )

    def changed_orders(self, orders_df: DataFrame) -> DataFrame:
        """Return the ``shop_orders`` rows whose status changed, with the new status applied."""
        new_statuses_df = self.changed_states.select(
            col("order_id").alias("id"), col("status").alias("new_status")
        )
        changed_df = orders_df.join(new_statuses_df, "id").where(
            col("status") != col("new_status")
        )
        return changed_df.withColumn("status", col("new_status")).select(
            *orders_df.columns
        )

    def changed_escrows(self, orders_df: DataFrame, escrows_df: DataFrame) -> DataFrame:
        """Return the ``escrows`` rows that changed, with their updated values."""
        contracts_df = orders_df.select(col("id").alias("order_id"), "contract")
        courier_address = to_stored_address(
            coalesce("courier_address", lit(ZERO_ADDRESS))
        ).alias("courier_address")
        updates_df = self.changed_states.join(contracts_df, "order_id").select(
            "contract", courier_address, "paid", "ended", "amount"
        )
        return escrows_df.select("contract", "owner_address", "customer_address").join(
            updates_df, "contract"
        )

    @property
    def _viable(self) -> DataFrame:
        """Commands that pass every check that does not depend on command ordering."""
        is_customer = col("wallet") == col("customer_address")
        is_eligible = (
            when(
                col("kind") == PAY, is_customer & ~col("paid") & col("due").isNotNull()
            )
            .when(col("kind") == PICK_UP, col("status") == CREATED)
            .otherwise(is_customer & col("status").isin(CREATED, PENDING))
        )
        return self._commands.where(
            col("field_fault").isNull() & ~col("ended") & is_eligible
        )

    def _with_milestones(self, commands_df: DataFrame) -> DataFrame:
        return commands_df.join(
            self.milestones.select("order_id", *COMMAND_KINDS), "order_id", "left"
        )


def replay_log(shop: Shop) -> Replay:
    """Replay the full command log against the stored orders."""
    return Replay(parse_commands(shop.order_commands), build_order_states(shop))


def derive_status(picked_up: Column, delivered: Column) -> Column:
    """Derive an order's status from its initial status and any subsequent pickup or delivery."""
    return when(delivered, COMPLETE).when(picked_up, PENDING).otherwise(col("status"))


def _previously_accepted(kind: str) -> Column:
    """Return whether the order has an accepted command of this kind before the current row's command."""
    return coalesce(col(kind) < col("step"), lit(False))


def _is_paid() -> Column:
    return col("paid") | _previously_accepted(PAY)


def _courier_address(picked_up: Column | None = None) -> Column:
    new_courier = nullif(col(PICK_UP)["wallet"], lit(ZERO_ADDRESS))
    return when(
        _previously_accepted(PICK_UP) if picked_up is None else picked_up, new_courier
    ).otherwise(col("courier_address"))


def _request_error(status: Column) -> Column:
    """Return the first error, if any, from the request validation that precedes the escrow checks."""
    kind = col("kind")
    is_invalid_transition = ((kind == PICK_UP) & (status != CREATED)) | (
        (kind == DELIVER) & (status != PENDING)
    )
    id_error = first_failure(
        (~col("has_id"), MISSING_ORDER_ID),
        (status.isNull() | is_invalid_transition, INVALID_ORDER_ID),
    )
    return coalesce(id_error, "field_fault")
