"""Expected output rows for each job, computed from ``ReferenceShop``. Functions are named after the jobs."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import chain, pairwise, permutations
from operator import itemgetter
from os.path import commonprefix

import numpy as np

from tests.support.one_by_one import ZERO_ADDRESS, seconds_between, normalize_wallet
from tests.support.tables import run_sql
from tillworks.plans.sql import get_sql_statements


def catalog_file_records(shop):
    return [vars(record).values() for record in chain(*shop.records.values())]


def catalog_record_errors(shop):
    invalid_records = (
        record for record in chain(*shop.records.values()) if record.price is None
    )
    return [
        (
            r.upload_id,
            r.line_no,
            "price" if r.field_count == 3 else "field_count",
            r.price_text,
        )
        for r in invalid_records
    ]


def catalog_duplicate_names(shop):
    product_id_by_name = {
        product.name.lower(): product.id
        for product in sorted(shop.products, key=lambda product: -product.id)
    }
    for records in shop.records.values():
        first_line_by_name = {}
        for record in (record for record in records if record.name is not None):
            key = record.name.lower()
            if key in product_id_by_name or key in first_line_by_name:
                yield record.upload_id, record.line_no, record.name, product_id_by_name.get(
                    key
                ), first_line_by_name.get(
                    key
                )
            first_line_by_name.setdefault(key, record.line_no)


def catalog_upload_precheck(shop):
    existing_names = {product.name.lower() for product in shop.products}
    return [
        (
            u.upload_id,
            shop.upload_message(u, existing_names),
            len(shop.records[u.upload_id]),
        )
        for u in shop.catalog_uploads
    ]


def catalog_import(shop):
    return shop.imported.outcomes


def catalog_new_products(shop):
    return shop.imported.products


def catalog_category_upsert(shop):
    return [(row.id, row.name, False) for row in shop.categories] + [
        (*row, True) for row in shop.imported.categories
    ]


def catalog_new_links(shop):
    return shop.imported.links


def order_request_items(shop):
    items = (
        (request, item)
        for request in shop.order_requests
        for item in shop.items(request) or []
    )
    return [
        (request.request_id, item.item_no, *item.states, item.product_id, item.quantity)
        for request, item in items
    ]


def order_item_errors(shop):
    items = (
        (request, item)
        for request in shop.order_requests
        for item in shop.items(request) or []
    )
    return [
        (request.request_id, item.item_no, item.message)
        for request, item in items
        if item.message
    ]


def order_intake(shop):
    return shop.intake.outcomes


def order_verdict(shop):
    return [
        (request_id, message, *totals)
        for request_id, message, _, *totals in shop.intake.outcomes
    ]


def repeated_order_submissions(shop):
    for _, orders in _group_by(
        shop.intake.placed, lambda order: (order.email.lower(), order.body)
    ):
        duplicate_pairs = (
            (previous, current)
            for previous, current in pairwise(orders)
            if seconds_between(previous.ts, current.ts) <= 600
        )
        yield from (
            (
                current.request_id,
                previous.request_id,
                current.email,
                current.ts,
                current.price,
            )
            for previous, current in duplicate_pairs
        )


def order_new_lines(shop):
    return shop.intake.lines


def order_command_precheck(shop):
    states = shop.opening_states()
    return [
        (c.command_id, c.kind, c.order_id, shop.command_precheck(c, states))
        for c in shop.lifecycle.outcomes
    ]


def order_lifecycle_replay(shop):
    return [
        (c.command_id, c.kind, c.order_id, c.message) for c in shop.lifecycle.outcomes
    ]


def apply_payments(shop):
    outcomes = shop.apply_commands("pay").outcomes
    return [
        (c.command_id, c.order_id, c.message, None if c.message else c.after.amount)
        for c in outcomes
    ]


def apply_pickups(shop):
    outcomes = shop.apply_commands("pick_up").outcomes
    return [
        (c.command_id, c.order_id, c.message, None if c.message else c.after.courier)
        for c in outcomes
    ]


def apply_deliveries(shop):
    return [
        (c.command_id, c.order_id, c.message)
        for c in shop.apply_commands("deliver").outcomes
    ]


def order_state_merge(shop):
    for order_id, state in shop.lifecycle.states.items():
        changed_at = max(
            (command.ts for command in state.accepted.values()), default=None
        )
        yield order_id, state.status, state.paid, state.ended, state.amount, _courier_or_none(
            state
        ), changed_at


def order_stage_history(shop):
    def get_stage(state):
        return "PAID" if state.status == "CREATED" and state.paid else state.status

    for order_id, initial_state in shop.opening_states().items():
        commands = shop.lifecycle.states[order_id].accepted.values()
        periods = [
            (get_stage(initial_state), None, None),
            *((get_stage(c.after), c.command_id, c.ts) for c in commands),
        ]
        end_times = [*(command.ts for command in commands), None]
        yield from (
            (order_id, version, *period, valid_to)
            for version, (period, valid_to) in enumerate(zip(periods, end_times))
        )


def daily_order_backlog(shop):
    for stage, periods in _group_by(
        order_stage_history(shop), lambda period: period[2]
    ):
        starts, ends = (
            [period[index].date() for period in periods if period[index]]
            for index in (4, 5)
        )
        first_day, last_day = (
            shop.order_commands[index].ts.date() for index in (0, -1)
        )
        for day in (
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ):
            backlog = (
                len(periods)
                - sum(start > day for start in starts)
                - sum(end <= day for end in ends)
            )
            yield stage, day, starts.count(day), ends.count(day), backlog


def delivery_lead_times(shop):
    pick_ups = (
        command for command in shop.lifecycle.outcomes if command.kind == "pick_up"
    )
    for email, commands in _group_by(pick_ups, lambda command: command.email.lower()):
        picked_up_orders = [
            shop.lifecycle.states[command.order_id].accepted
            for command in commands
            if not command.message
        ]
        hours = [
            seconds_between(events["pick_up"].ts, events["deliver"].ts) / 3600
            for events in picked_up_orders
            if "deliver" in events
        ]
        quantiles = np.quantile(hours, [0.5, 0.9]).tolist() if hours else [None, None]
        yield email, len(picked_up_orders), len(commands) - len(picked_up_orders), len(
            hours
        ), *quantiles


def commands_on_foreign_orders(shop):
    owner_by_order = {order.id: order.email.lower() for order in shop.shop_orders}
    customer_commands = (
        command
        for command in shop.lifecycle.outcomes
        if command.kind != "pick_up" and command.order_id in owner_by_order
    )
    for email, attempts in _group_by(
        (c for c in customer_commands if c.email.lower() != owner_by_order[c.order_id]),
        lambda c: c.email.lower(),
    ):
        order_ids = {command.order_id for command in attempts}
        accepted_count = sum(command.message is None for command in attempts)
        yield email, len(attempts), accepted_count, len(order_ids), len(
            set(map(owner_by_order.get, order_ids))
        ), attempts[0].ts, attempts[-1].ts


def escrow_daily_ledger(shop):
    balance = sum(
        escrow.amount for escrow in shop.escrows if escrow.paid and not escrow.ended
    )
    transactions = (
        command
        for command in shop.lifecycle.outcomes
        if not command.message and command.kind != "pick_up"
    )
    for day, commands in _group_by(transactions, lambda command: command.ts.date()):
        paid_in = sum(
            command.after.amount for command in commands if command.kind == "pay"
        )
        released = [
            command.after.amount for command in commands if command.kind == "deliver"
        ]
        courier_payouts = [math.trunc(amount * Decimal("0.2")) for amount in released]
        owner_payout = sum(
            math.trunc((amount - payout) * Decimal("0.8"))
            for amount, payout in zip(released, courier_payouts)
        )
        balance += paid_in - sum(released)
        yield day, paid_in, sum(courier_payouts), owner_payout, sum(released) - sum(
            courier_payouts
        ) - owner_payout, balance


def register_accounts(shop):
    outcomes = shop.apply_account_requests(
        "register_customer", "register_courier"
    ).outcomes
    return [(r.request_id, r.email, r.message, r.role_name) for r in outcomes]


def delete_accounts(shop):
    outcomes = shop.apply_account_requests("delete").outcomes
    return [
        (
            r.request_id,
            r.key,
            r.message,
            None if r.message else r.ts + timedelta(hours=1),
        )
        for r in outcomes
    ]


def account_log_replay(shop):
    return [
        (r.request_id, r.kind, r.message, r.role_name)
        for r in shop.account_log.outcomes
    ]


def account_state_merge(shop):
    for key, accounts in shop.account_log.accounts.items():
        deletions = sum(
            event.kind == "delete" for event in shop.account_log.events[key]
        )
        yield from (
            (a.email, a.forename, a.surname, a.role_name, a.ts, deletions)
            for a in accounts
        )


def access_audit(shop):
    return [(call.access_id, call.code, call.message) for call in shop.calls]


def revived_token_accesses(shop):
    for call in (call for call in shop.calls if call.code == 200):
        if deletions := [
            event.ts
            for event in call.history
            if event.kind == "delete" and event.ts >= call.issued_at
        ]:
            registration = [event for event in call.history if event.kind != "delete"][
                -1
            ]
            access_fields = call.email.lower(), call.route, call.token_role
            yield call.access_id, *access_fields, deletions[
                -1
            ], registration.ts, registration.role_name


def failed_login_bursts(shop):
    logins = (
        request for request in shop.account_log.outcomes if request.kind == "login"
    )
    for email, attempts in _group_by(logins, lambda login: login.key):
        bursts = []
        for failure in (
            login for login in attempts if login.message == "Invalid credentials."
        ):
            if not bursts or seconds_between(bursts[-1][-1].ts, failure.ts) > 300:
                bursts.append([])
            bursts[-1].append(failure)
        for burst in (burst for burst in bursts if len(burst) >= 5):
            start, end = burst[0].ts, burst[-1].ts
            succeeded = any(
                not login.message
                and login.ts >= start
                and seconds_between(end, login.ts) <= 300
                for login in attempts
            )
            yield email, start, end, len(burst), len(
                {login.credential for login in burst}
            ), succeeded


def product_statistics_refresh(shop):
    ordered, delivered = Counter(), Counter()
    for _, _, product_id, quantity, _ in shop.intake.lines:
        ordered[product_id] += quantity
    for line in shop.order_lines:
        if (
            line.order_id in shop.order
            and "deliver" in shop.lifecycle.states[line.order_id].accepted
        ):
            delivered[line.product_id] += line.quantity
    sold, waiting = _closing_units(shop)
    affected_products = (
        product
        for product in shop.products
        if product.id in ordered or product.id in delivered
    )
    return [
        (p.name, ordered[p.id], delivered[p.id], sold[p.id], waiting[p.id])
        for p in affected_products
    ]


def shop_batch_close(shop):
    sold, waiting = _closing_units(shop)
    links = [
        (link.id, link.product_id, link.category_id)
        for link in shop.product_categories
        if link.product_id in shop.product
    ]
    products_by_category = defaultdict(list)
    for _, product_id, category_id in links + shop.imported.links:
        products_by_category[category_id].append(product_id)
    rows = [
        (
            name,
            len(set(products_by_category[key])),
            sum(sold[product] for product in products_by_category[key]),
            sum(waiting[product] for product in products_by_category[key]),
        )
        for key, name, _ in catalog_category_upsert(shop)
    ]
    return [
        (rank, *row)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[2], row[0])), 1)
    ]


def rejection_summary(shop):
    outcomes = chain(
        (
            ("upload", upload.ts, outcome[1])
            for upload, outcome in zip(shop.catalog_uploads, shop.imported.outcomes)
        ),
        (
            ("order", request.ts, outcome[1])
            for request, outcome in zip(shop.order_requests, shop.intake.outcomes)
        ),
        (
            (request.kind, request.ts, request.message)
            for request in shop.lifecycle.outcomes + shop.account_log.outcomes
        ),
    )
    for (kind, day), requests in _group_by(
        outcomes, lambda outcome: (outcome[0], outcome[1].date())
    ):
        messages = (message or "accepted" for _, _, message in requests)
        masked = (
            (
                "Product NAME already exists."
                if kind == "upload" and m.startswith("Product")
                else m
            )
            for m in messages
        )
        for reason, count in Counter(
            re.sub(r"\d+", "N", message) for message in masked
        ).items():
            yield kind, day, reason, count, count / len(requests)


def search_to_order_attribution(shop):
    searches = [call for call in shop.access_log if call.route == "/search"]
    searches_by_email = dict(
        _group_by(searches, lambda call: call.email and call.email.lower())
    )
    attributed_prices = defaultdict(list)
    for order in shop.intake.placed:
        if recent_searches := [
            call
            for call in searches_by_email.get(order.email.lower(), [])
            if 0 <= seconds_between(call.ts, order.ts) <= 1800
        ]:
            attributed_prices[recent_searches[-1].access_id].append(order.price)
    for term, calls in _group_by(searches, lambda call: (call.name_term or "").lower()):
        prices = [
            attributed_prices[call.access_id]
            for call in calls
            if call.access_id in attributed_prices
        ]
        yield term, len(calls), len(prices), sum(map(len, prices)), sum(
            map(sum, prices), Decimal(0)
        )


def search_term_corrections(shop):
    def is_one_edit_apart(left, right):
        prefix_len = len(commonprefix([left, right]))
        suffixes = (
            (left[prefix_len + left_skip :], right[prefix_len + right_skip :])
            for left_skip, right_skip in [(1, 1), (1, 0), (0, 1)]
        )
        return left != right and any(
            left_suffix == right_suffix for left_suffix, right_suffix in suffixes
        )

    word_counts = Counter(
        word
        for product in shop.products
        for word in set(product.name.lower().split(" "))
        if word
    )
    unmatched_searches = run_sql(
        shop.folder, get_sql_statements()["searches_without_products"]
    ).to_pylist()
    for term, searches in _group_by(
        (search for search in unmatched_searches if search["cause"] == "name"),
        itemgetter("name_term"),
    ):
        if candidates := [
            word for word in word_counts if is_one_edit_apart(term, word)
        ]:
            correction = min(candidates, key=lambda word: (-word_counts[word], word))
            yield term, sum(
                search["searches"] for search in searches
            ), correction, word_counts[correction]


def wallet_linked_customers(shop):
    wallets_by_email = defaultdict(set)
    emails_by_wallet = defaultdict(set)
    for order in (order for order in shop.shop_orders if order.contract in shop.escrow):
        wallet = normalize_wallet(shop.escrow[order.contract].customer_address)
        wallets_by_email[order.email.lower()].add(wallet)
        emails_by_wallet[wallet].add(order.email.lower())
    unvisited = {order.email.lower() for order in shop.shop_orders}
    while unvisited:
        component, visited_wallets = [unvisited.pop()], set()
        for email in component:
            for wallet in wallets_by_email[email] - visited_wallets:
                visited_wallets.add(wallet)
                component += emails_by_wallet[wallet] & unvisited
                unvisited -= emails_by_wallet[wallet]
        yield from (
            (email, min(component), len(component), len(visited_wallets))
            for email in component
        )


def product_copurchase_rank(shop):
    weights = Counter(
        pair for basket in shop.baskets for pair in permutations(basket, 2)
    )
    degree = Counter(product for product, _ in weights)
    weighted_degree = Counter()
    for (product, _), weight in weights.items():
        weighted_degree[product] += weight
    scores = {product: 1 / len(weighted_degree) for product in weighted_degree}
    for _ in range(20):
        previous_scores, scores = scores, {
            product: 0.15 / len(weighted_degree) for product in weighted_degree
        }
        for (product, neighbour), weight in weights.items():
            scores[product] += (
                0.85 * previous_scores[neighbour] * weight / weighted_degree[neighbour]
            )
    return [(product, degree[product], score) for product, score in scores.items()]


def frequent_product_sets(shop):
    baskets_by_product = defaultdict(set)
    for basket_id, basket in enumerate(shop.baskets):
        for product in basket:
            baskets_by_product[product].add(basket_id)

    def extend_itemset(prefix, candidates):
        candidates = [
            (product, baskets)
            for product, baskets in candidates
            if len(baskets) >= max(5, len(shop.baskets) / 1000)
        ]
        for index, (product, baskets) in enumerate(candidates):
            itemset = [*prefix, product]
            if prefix:
                yield ",".join(map(str, itemset)), len(itemset), len(baskets), len(
                    baskets
                ) / len(shop.baskets)
            yield from extend_itemset(
                itemset,
                [
                    (other, baskets & other_baskets)
                    for other, other_baskets in candidates[index + 1 :]
                ],
            )

    return extend_itemset([], sorted(baskets_by_product.items()))


def order_lifecycle_stream(shop):
    return [
        (c.command_id, c.kind, c.order_id, c.message, c.after and c.after.status)
        for c in shop.lifecycle.outcomes
    ]


def order_state_late_stream(shop):
    changed = (
        (order_id, state)
        for order_id, state in shop.lifecycle.states.items()
        if state.accepted
    )
    return [
        (order_id, s.status, s.paid, s.amount, _courier_or_none(s), len(s.accepted))
        for order_id, s in changed
    ]


def overdue_pickups_stream(shop):
    for order_id, state in shop.lifecycle.states.items():
        payment = state.accepted.get("pay")
        pick_up = state.accepted.get("pick_up")
        if payment and payment.after.status == "CREATED":
            due_at = payment.ts + timedelta(days=1)
            if due_at < shop.order_commands[-1].ts and not (
                pick_up and pick_up.ts <= due_at
            ):
                yield order_id, payment.ts, due_at, state.amount


def order_intake_stream(shop):
    """Return placed orders without order_id, which depends on micro-batch boundaries."""
    return [
        (o.request_id, o.email, o.ts, o.wallet, o.line_count, o.price)
        for o in shop.intake.placed
    ]


def product_statistics_stream(shop):
    sold, waiting = _closing_units(shop)
    return [
        (p.name, sold[p.id], waiting[p.id])
        for p in shop.products
        if sold[p.id] + waiting[p.id] > 0
    ]


def catalog_import_stream(shop):
    existing_link_counts = Counter(link.product_id for link in shop.product_categories)
    new_link_counts = Counter(product_id for _, product_id, _ in shop.imported.links)
    existing_rows = [
        (
            product.id,
            product.name,
            product.price,
            None,
            existing_link_counts[product.id],
        )
        for product in shop.products
    ]
    return existing_rows + [
        (*product[:4], new_link_counts[product[0]])
        for product in shop.imported.products
    ]


def access_guard_stream(shop):
    return [
        (c.access_id, c.ts, c.route, c.email, c.code, c.message)
        for c in shop.calls
        if c.code != 200
    ]


def search_trends_stream(shop):
    counts = Counter()
    for call in shop.access_log:
        if (
            call.route == "/search"
            and call.name_term
            and seconds_between(call.ts, call.logged_at) <= 3600
        ):
            latest_window_start = call.ts.replace(
                hour=call.ts.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            counts.update(
                (latest_window_start - timedelta(hours=offset), call.name_term.lower())
                for offset in (0, 6, 12, 18)
            )
    return [
        (start, start + timedelta(days=1), term, count)
        for (start, term), count in counts.items()
    ]


def shop_database_extract(shop):
    for table in (
        "categories",
        "product_categories",
        "products",
        "order_lines",
        "shop_orders",
    ):
        rows = [vars(row) for row in getattr(shop, table)]
        ids = [row["id"] for row in rows]
        text_length = sum(
            len(value)
            for row in rows
            for value in row.values()
            if isinstance(value, str)
        )
        control_total = sum(row.get("price", row.get("quantity", 0)) for row in rows)
        yield table, len(rows), min(ids, default=None), max(
            ids, default=None
        ), text_length, float(control_total)


def order_database_append(shop):
    orders = [(order.id, order.status, order.price) for order in shop.shop_orders]
    orders += [
        (order_id, "CREATED", price)
        for _, message, order_id, _, price in shop.intake.outcomes
        if not message
    ]
    for status, group in _group_by(orders, lambda order: order[1]):
        ids = {order_id for order_id, _, _ in group}
        quantities = [
            quantity
            for order_id, _, quantity in _closing_lines(shop)
            if order_id in ids
        ]
        yield status, len(group), sum(price for _, _, price in group), len(
            quantities
        ), sum(quantities)


def order_status_database_update(shop):
    states = shop.lifecycle.states
    return [
        (
            o.id,
            o.price,
            states[o.id].status,
            o.created_at,
            o.email,
            o.contract,
            o.status,
        )
        for o in shop.shop_orders
    ]


def catalog_database_import(shop):
    products = {p.id: (p.name, p.price) for p in shop.products} | {
        row[0]: row[1:3] for row in shop.imported.products
    }
    categories = {key: name for key, name, _ in catalog_category_upsert(shop)}
    links = [
        tuple(vars(link).values()) for link in shop.product_categories
    ] + shop.imported.links
    for link_id, product_id, category_id in links:
        yield link_id, product_id, *products.get(
            product_id, (None, None)
        ), category_id, categories.get(category_id)
    yield from (
        (None, key, *products[key], None, None)
        for key in products.keys() - {link[1] for link in links}
    )
    yield from (
        (*[None] * 4, key, categories[key])
        for key in categories.keys() - {link[2] for link in links}
    )


def account_database_extract(shop):
    return [
        (account.email, account.forename, account.surname, account.role_name)
        for account in shop.accounts
    ]


def account_database_sync(shop):
    before = _account_values(shop.accounts)
    after = _account_values(chain(*shop.account_log.accounts.values()))
    yield from (
        (email, "deleted", None, None, None) for email in before.keys() - after.keys()
    )
    for email, values in after.items():
        change_type = (
            "inserted"
            if email not in before
            else "kept" if values == before[email] else "replaced"
        )
        yield email, change_type, values["forename"], values["surname"], values[
            "role_name"
        ]


def snapshot_change_feed(shop):
    inserted = {
        "products": shop.imported.products,
        "categories": shop.imported.categories,
        "product_categories": shop.imported.links,
        "shop_orders": [
            outcome[2:] for outcome in shop.intake.outcomes if not outcome[1]
        ],
        "order_lines": shop.intake.lines,
    }
    yield from (
        (table, str(row[0]), "insert", None)
        for table, rows in inserted.items()
        for row in rows
    )
    updated_orders = (
        order
        for order in shop.shop_orders
        if shop.lifecycle.states[order.id].status != order.status
    )
    yield from (
        ("shop_orders", str(order.id), "update", "status") for order in updated_orders
    )
    before = _account_values(shop.accounts)
    after = _account_values(chain(*shop.account_log.accounts.values()))
    yield from (
        ("accounts", email, "insert" if email in after else "delete", None)
        for email in before.keys() ^ after
    )
    for email in before.keys() & after.keys():
        if changed_columns := sorted(
            column for column, _ in before[email].items() - after[email].items()
        ):
            yield "accounts", email, "update", ",".join(changed_columns)


def _account_values(accounts):
    columns = ("credential", "forename", "surname", "role_name")
    return {
        account.email: {column: getattr(account, column) for column in columns}
        for account in accounts
    }


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def _courier_or_none(state):
    return None if state.courier == ZERO_ADDRESS else state.courier


def _closing_lines(shop):
    existing_lines = [
        (line.order_id, line.product_id, line.quantity) for line in shop.order_lines
    ]
    return existing_lines + [line[1:4] for line in shop.intake.lines]


def _closing_units(shop):
    status_by_order = {
        order_id: state.status for order_id, state in shop.lifecycle.states.items()
    }
    status_by_order |= {outcome[2]: "CREATED" for outcome in shop.intake.outcomes}
    sold, waiting = Counter(), Counter()
    for order_id, product_id, quantity in _closing_lines(shop):
        sold[product_id] += quantity * (status_by_order.get(order_id) == "COMPLETE")
        waiting[product_id] += quantity * (
            status_by_order.get(order_id) in ("CREATED", "PENDING")
        )
    return sold, waiting
