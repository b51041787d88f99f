"""Plain Python reference implementation of the shop's rules that processes requests sequentially."""

import csv
import io
import json
import math
import re
import string
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from types import SimpleNamespace

from tests.support.tables import read_rows
from tillworks.schemas import TABLES, get_key_column

ZERO_ADDRESS = "0" * 40


def first(*checks):
    return next((message for failed, message in checks if failed), None)


def seconds_between(start, end) -> float:
    return (end - start).total_seconds()


def normalize_wallet(address: str) -> str:
    return address.lower().removeprefix("0x")


def is_valid_wallet(value) -> bool:
    return (
        isinstance(value, str)
        and len(normalize_wallet(value)) == 40
        and set(normalize_wallet(value)) <= set(string.hexdigits)
    )


def is_valid_email(text: str) -> bool:
    user, _, host = text.partition("@")
    domain, _, suffix = host.partition(".")
    is_valid_host = (
        host.isascii()
        and domain.replace("_", "a").isalpha()
        and suffix.isalpha()
        and len(suffix) in (2, 3)
    )
    return len(text) <= 256 and user.replace("_", "a").isalnum() and is_valid_host


def parse_json_object(body) -> dict:
    try:
        value = json.loads(body or "", parse_constant=int)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def parse_positive_integer(value) -> int | None:
    return value if type(value) is int and 0 < value < 2**63 else None


def parse_price(text: str) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text, re.ASCII | re.IGNORECASE
    ):
        return None
    if not 0 < float(text) < 1e20:
        return None
    price = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return price if 0 < price < 10**14 else None


class ReferenceShop:
    """In-memory model of a shop that loads its tables as lists and computes the expected request outcomes."""

    def __init__(self, folder):
        self.folder = folder
        for table in TABLES:
            rows = read_rows(folder, table)
            if "ts" in TABLES[table]:
                rows_by_event_key = {
                    (row.ts, getattr(row, get_key_column(table))): row for row in rows
                }
                rows = [
                    rows_by_event_key[event_key]
                    for event_key in sorted(rows_by_event_key)
                ]
            setattr(self, table, rows)
        self.product = {product.id: product for product in self.products}
        self.order = {order.id: order for order in self.shop_orders}
        self.escrow = {escrow.contract: escrow for escrow in self.escrows}

    @cached_property
    def records(self) -> dict:
        """Parsed CSV records, keyed by upload_id."""

        def parse_record(upload, line_no, fields):
            categories, name, price_text = fields if len(fields) == 3 else [None] * 3
            price = parse_price(price_text or "")
            return SimpleNamespace(
                upload_id=upload.upload_id,
                line_no=line_no,
                field_count=len(fields),
                categories=categories,
                name=name,
                price_text=price_text,
                price=price,
            )

        return {
            upload.upload_id: [
                parse_record(upload, *indexed_row)
                for indexed_row in enumerate(
                    csv.reader(io.StringIO(upload.content or "", newline=""))
                )
            ]
            for upload in self.catalog_uploads
        }

    def upload_message(self, upload, existing_names: set) -> str | None:
        records = self.records[upload.upload_id]
        seen_names = set()
        errors = ["Field file is missing."] * (upload.content is None)
        errors += [
            f"Incorrect number of values on line {r.line_no}."
            for r in records
            if r.field_count != 3
        ]
        errors += [
            f"Incorrect price on line {r.line_no}." for r in records if r.price is None
        ]
        for name in (r.name for r in records if r.name is not None):
            errors += [f"Product {name} already exists."] * (
                name.lower() in existing_names or name.lower() in seen_names
            )
            seen_names.add(name.lower())
        return errors[0] if errors else None

    @cached_property
    def imported(self) -> SimpleNamespace:
        result = SimpleNamespace(outcomes=[], products=[], categories=[], links=[])
        product_names = {product.name.lower() for product in self.products}
        category_ids = {
            row.name.lower(): row.id
            for row in sorted(self.categories, key=lambda row: -row.id)
        }
        tables = (result.products, result.categories, result.links)
        last_product_id, last_category_id, last_link_id = map(
            _last_id, (self.products, self.categories, self.product_categories)
        )
        for upload in self.catalog_uploads:
            message, counts_before = self.upload_message(upload, product_names), list(
                map(len, tables)
            )
            for record in [] if message else self.records[upload.upload_id]:
                product_names.add(record.name.lower())
                last_product_id += 1
                result.products.append(
                    (
                        last_product_id,
                        record.name,
                        record.price,
                        upload.upload_id,
                        record.line_no,
                    )
                )
                for category_name in record.categories.split("|"):
                    if category_name.lower() not in category_ids:
                        category_ids[category_name.lower()] = last_category_id = (
                            last_category_id + 1
                        )
                        result.categories.append((last_category_id, category_name))
                    last_link_id += 1
                    result.links.append(
                        (
                            last_link_id,
                            last_product_id,
                            category_ids[category_name.lower()],
                        )
                    )
            result.outcomes.append(
                (
                    upload.upload_id,
                    message,
                    *(len(rows) - count for rows, count in zip(tables, counts_before)),
                )
            )
        return result

    def items(self, request) -> list[SimpleNamespace] | None:
        raw_items = parse_json_object(request.body).get("requests")
        if not isinstance(raw_items, list):
            return None
        items = []
        for item_no, element in enumerate(raw_items):
            element = element if isinstance(element, dict) else {}
            product_id = parse_positive_integer(element.get("id"))
            quantity = parse_positive_integer(element.get("quantity"))
            states = [
                (
                    "missing"
                    if key not in element
                    else "ok" if parse_positive_integer(element[key]) else "invalid"
                )
                for key in ("id", "quantity")
            ]
            error = first(
                (states[0] == "missing", "Product id is missing"),
                (states[1] == "missing", "Product quantity is missing"),
                (not product_id, "Invalid product id"),
                (not quantity, "Invalid product quantity"),
                (product_id not in self.product, "Invalid product"),
            )
            message = error and f"{error} for request number {item_no}."
            items.append(
                SimpleNamespace(
                    item_no=item_no,
                    states=states,
                    product_id=product_id,
                    quantity=quantity,
                    message=message,
                )
            )
        return items

    @cached_property
    def intake(self) -> SimpleNamespace:
        result = SimpleNamespace(outcomes=[], placed=[], lines=[])
        last_order_id = _last_id(self.shop_orders)
        last_line_id = _last_id(self.order_lines)
        for request in self.order_requests:
            items, address = self.items(request), parse_json_object(request.body).get(
                "address", ""
            )
            message = first(
                (items is None, "Field requests is missing."),
                *((item.message, item.message) for item in items or []),
                (address == "", "Field address is missing."),
                (not is_valid_wallet(address), "Invalid address."),
            )
            if message:
                result.outcomes.append((request.request_id, message, None, None, None))
                continue
            last_order_id += 1
            line_totals = [
                self.product[item.product_id].price * item.quantity for item in items
            ]
            for item, line_total in zip(items, line_totals):
                last_line_id += 1
                result.lines.append(
                    (
                        last_line_id,
                        last_order_id,
                        item.product_id,
                        item.quantity,
                        line_total,
                    )
                )
            price = sum(line_totals, Decimal(0))
            result.outcomes.append(
                (request.request_id, None, last_order_id, len(items), price)
            )
            result.placed.append(
                SimpleNamespace(
                    **vars(request),
                    wallet=normalize_wallet(address),
                    line_count=len(items),
                    price=price,
                )
            )
        return result

    def opening_states(self) -> dict:
        def build_initial_state(order):
            escrow = self.escrow.get(order.contract)
            return SimpleNamespace(
                status=order.status,
                price=order.price,
                customer=escrow and normalize_wallet(escrow.customer_address),
                courier=(
                    normalize_wallet(escrow.courier_address) if escrow else ZERO_ADDRESS
                ),
                paid=bool(escrow and escrow.paid),
                ended=bool(escrow and escrow.ended),
                amount=escrow.amount if escrow else 0,
                accepted={},
            )

        return {order.id: build_initial_state(order) for order in self.shop_orders}

    def command_precheck(self, command, states: dict) -> str | None:
        body = parse_json_object(command.body)
        state = states.get(parse_positive_integer(body.get("id")))
        required_status = {"pick_up": "CREATED", "deliver": "PENDING"}.get(command.kind)
        is_pickup = command.kind == "pick_up"
        return first(
            ("id" not in body, "Missing order id."),
            (
                not state or required_status not in (None, state.status),
                "Invalid order id.",
            ),
            (is_pickup and body.get("address", "") == "", "Missing address."),
            (
                is_pickup and not is_valid_wallet(body.get("address")),
                "Invalid address.",
            ),
            (not is_pickup and body.get("keys", "") == "", "Missing keys."),
            (not is_pickup and body.get("passphrase", "") == "", "Missing passphrase."),
            (not is_pickup and command.signer is None, "Invalid credentials."),
        )

    def apply_commands(self, *kinds: str) -> SimpleNamespace:
        states, outcomes = self.opening_states(), []
        for command in (
            command for command in self.order_commands if command.kind in kinds
        ):
            body = parse_json_object(command.body)
            order_id = parse_positive_integer(body.get("id"))
            state = states.get(order_id)
            message = self.command_precheck(command, states) or _escrow_error_message(
                command, state
            )
            outcome = SimpleNamespace(
                **vars(command), order_id=order_id, message=message
            )
            if not message:
                if command.kind == "pay":
                    state.paid, state.amount = True, math.ceil(
                        self.order[order_id].price
                    )
                elif command.kind == "pick_up":
                    state.status, state.courier = "PENDING", normalize_wallet(
                        body["address"]
                    )
                else:
                    state.status, state.ended = "COMPLETE", True
                state.accepted[command.kind] = outcome
            outcome.after = state and SimpleNamespace(**vars(state))
            outcomes.append(outcome)
        return SimpleNamespace(states=states, outcomes=outcomes)

    @cached_property
    def lifecycle(self) -> SimpleNamespace:
        return self.apply_commands("pay", "pick_up", "deliver")

    def apply_account_requests(self, *kinds: str) -> SimpleNamespace:
        accounts = defaultdict(list)
        events = defaultdict(list)
        outcomes = []
        for account in sorted(self.accounts, key=lambda account: account.email):
            accounts[account.email.lower()].append(
                SimpleNamespace(**vars(account), ts=None)
            )
        for request in (
            request for request in self.account_requests if request.kind in kinds
        ):
            email_key = request.email and request.email.lower()
            matching_accounts = [
                account
                for account in accounts[email_key]
                if account.credential == request.credential
            ]
            outcome = SimpleNamespace(**vars(request), key=email_key, role_name=None)
            outcome.message = _account_error_message(
                request, accounts[email_key], matching_accounts
            )
            outcomes.append(outcome)
            if outcome.message:
                continue
            if request.kind == "login":
                outcome.role_name = matching_accounts[0].role_name
                continue
            outcome.role_name = (
                None
                if request.kind == "delete"
                else request.kind.removeprefix("register_")
            )
            accounts[email_key] = [] if request.kind == "delete" else [outcome]
            events[email_key].append(outcome)
        return SimpleNamespace(accounts=accounts, events=events, outcomes=outcomes)

    @cached_property
    def account_log(self) -> SimpleNamespace:
        return self.apply_account_requests(
            "register_customer", "register_courier", "login", "delete"
        )

    @cached_property
    def calls(self) -> list[SimpleNamespace]:
        """Access log entries with their status code, message and the email's account events as of the call."""
        outcomes = []
        for call in self.access_log:
            history = [
                event
                for event in self.account_log.events[call.email and call.email.lower()]
                if event.ts <= call.ts
            ]
            has_token = call.email is not None and call.issued_at is not None
            code, message = first(
                (not has_token, (401, "Missing Authorization Header")),
                (
                    has_token and seconds_between(call.issued_at, call.ts) > 3600,
                    (401, "Token has expired"),
                ),
                (
                    call.token_role is None
                    or call.required_role not in call.token_role,
                    (401, "Missing Authorization Header"),
                ),
                (
                    history
                    and history[-1].kind == "delete"
                    and seconds_between(history[-1].ts, call.ts) <= 3600,
                    (403, "Permission denied!"),
                ),
                (True, (200, None)),
            )
            outcomes.append(
                SimpleNamespace(
                    **vars(call), code=code, message=message, history=history
                )
            )
        return outcomes

    @cached_property
    def baskets(self) -> list[set]:
        products_by_order = defaultdict(set)
        for line in self.order_lines:
            if line.order_id in self.order and line.product_id in self.product:
                products_by_order[line.order_id].add(line.product_id)
        return list(products_by_order.values())


def _last_id(rows: list) -> int:
    return max((row.id for row in rows), default=0)


def _escrow_error_message(command, state) -> str | None:
    unpaid_check = (not state.paid, "Transfer not complete.")
    ended_check = (state.ended, "Pickup already complete.")
    if command.kind == "pick_up":
        return first(unpaid_check, ended_check)
    signer_mismatch = normalize_wallet(command.signer) != state.customer
    if command.kind == "deliver":
        return first(
            (signer_mismatch, "Invalid customer account."),
            unpaid_check,
            (state.courier == ZERO_ADDRESS, "Delivery not complete."),
            ended_check,
        )
    return first(
        (signer_mismatch, "Insufficient funds."),
        (state.paid, "Transfer already complete."),
        (state.ended or state.price > 2**63 - 1, "Insufficient funds."),
    )


def _account_error_message(
    request, existing_accounts: list, matching_accounts: list
) -> str | None:
    if request.kind == "delete":
        return None if existing_accounts else "Unknown user."
    name_fields = (
        {}
        if request.kind == "login"
        else {"forename": request.forename, "surname": request.surname}
    )
    required_fields = name_fields | {
        "email": request.email,
        "password": request.credential,
    }
    return first(
        *(
            (not value, f"Field {field} is missing.")
            for field, value in required_fields.items()
        ),
        (not is_valid_email(request.email or ""), "Invalid email."),
        (
            name_fields and not 8 <= len(request.credential or "") <= 256,
            "Invalid password.",
        ),
        (name_fields and existing_accounts, "Email already exists."),
        (not name_fields and not matching_accounts, "Invalid credentials."),
    )
