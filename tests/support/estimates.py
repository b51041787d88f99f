"""Assertions for jobs with approximate or non-deterministic output. Each check is named after its job."""

import math
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import chain

import numpy as np

from tests.support.one_by_one import seconds_between
from tests.support.tables import assert_same_rows, read_rows
from tillworks.operators.erasure import PERSONAL_TABLES
from tillworks.schemas import get_key_column


def approx_category_buyers(shop, rows):
    buyers = defaultdict(set)
    categories_by_product = _categories_by_product(shop)
    for line, order in _get_sales_lines(shop):
        for category_id in (
            categories_by_product[line.product_id] if order.status == "COMPLETE" else ()
        ):
            buyers[category_id].add(order.email.lower())
    assert_same_rows(
        [row[:2] for row in rows],
        [(category.id, category.name) for category in shop.categories],
    )
    for category_id, _, estimate in rows:
        assert _is_within_tolerance(estimate, len(buyers[category_id]))


def approx_order_value_quantiles(shop, rows):
    prices = defaultdict(list)
    for order in shop.shop_orders:
        prices[f"{order.created_at:%Y-%m}", order.status].append(float(order.price))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(values)) for group, values in prices.items()],
    )
    for month, status, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranked = enumerate(sorted(prices[month, status]), 1)
            assert estimate in [
                price
                for rank, price in ranked
                if abs(rank - quantile * count) <= 0.001 * count + 1
            ]


def approx_best_sellers(shop, rows):
    counts = Counter(line.product_id for line in shop.order_lines)
    total = len(shop.order_lines)
    assert {product for product, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for product_id, estimate, total_lines in rows:
        assert total_lines == total
        assert counts[product_id] >= 0.001 * total >= abs(estimate - counts[product_id])


def approx_active_users(shop, rows):
    users = defaultdict(set)
    for call in (
        call
        for call in shop.access_log
        if call.email is not None and call.token_role is not None
    ):
        users[call.token_role, call.ts.date()].add(call.email.lower())
    assert_same_rows([row[:2] for row in rows], list(users))
    for role, day, daily, weekly in rows:
        assert _is_within_tolerance(daily, len(users[role, day]))
        assert _is_within_tolerance(
            weekly,
            len(
                set().union(
                    *(users[role, day - timedelta(offset)] for offset in range(7))
                )
            ),
        )


def find_similar_product_pairs(shop) -> dict:
    """Return the trigram Jaccard similarity of each qualifying (upload_id, line_no, product_id) by brute force."""

    def get_trigrams(name):
        return {
            name.lower()[start : start + 3] for start in range(len(name.lower()) - 2)
        }

    existing_products = [
        (product, get_trigrams(product.name)) for product in shop.products
    ]
    pairs = {}
    for record in (record for record in chain(*shop.records.values()) if record.name):
        record_trigrams = get_trigrams(record.name)
        for product, product_trigrams in existing_products:
            overlap = len(record_trigrams & product_trigrams)
            if (
                overlap
                and 9 * overlap >= 4 * (len(record_trigrams) + len(product_trigrams))
                and record.name.lower() != product.name.lower()
            ):
                pairs[record.upload_id, record.line_no, product.id] = overlap / len(
                    record_trigrams | product_trigrams
                )
    return pairs


def approx_lookalike_products(shop, rows):
    pairs = find_similar_product_pairs(shop)
    assert len(set(rows)) == len(rows)
    assert all(pairs.get(row[:3]) == row[3] for row in rows)
    assert len(pairs) - len(rows) <= max(1, 0.05 * len(pairs))


def get_erased_emails(shop):
    emails_with_events = {
        email for email, events in shop.account_log.events.items() if events
    }
    known_emails = emails_with_events | {
        order.email.lower() for order in shop.shop_orders
    }
    return {email for email in known_emails if not shop.account_log.accounts.get(email)}


def deleted_account_erasure(shop, rows):
    erased_emails = get_erased_emails(shop)
    affected_rows = Counter()
    for table in PERSONAL_TABLES:
        rows_with_email = (
            row for row in read_rows(shop.folder, table) if row.email is not None
        )
        row_keys = (
            (table, getattr(row, get_key_column(table)), row.email.lower())
            for row in rows_with_email
        )
        affected_rows.update(
            row_key for row_key in row_keys if row_key[2] in erased_emails
        )
    counts_by_email = Counter(email for _, _, email in affected_rows)
    expected = [
        (table, key, copies, counts_by_email[email])
        for (table, key, email), copies in affected_rows.items()
    ]
    assert_same_rows([(*row[:3], row[4]) for row in rows], expected)
    pseudonyms = {row[:2]: row[3] for row in rows}
    pairs = {(email, pseudonyms[table, key]) for table, key, email in affected_rows}
    assert len(pairs) == len(counts_by_email) == len(
        set(pseudonyms.values())
    ) and "@" not in "".join(pseudonyms.values())


def product_recommendations(shop, rows):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    as_of_date = _latest_order_date(shop)
    for line, order in _get_sales_lines(shop):
        (
            test_purchases
            if (as_of_date - order.created_at.date()).days < 28
            else train_purchases
        )[order.email.lower()].add(line.product_id)
    buyer_counts = Counter(chain(*train_purchases.values()))
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for email, rank, product_id, score in sorted(rows):
        recommendations[email].append((product_id, score))
        assert (
            rank == len(recommendations[email])
            and math.isfinite(score)
            and product_id in buyer_counts
        )
    assert recommendations.keys() <= train_purchases.keys()

    hits = baseline_hits = 0
    for email, purchased in train_purchases.items():
        products = {product for product, _ in recommendations[email]}
        scores = [score for _, score in recommendations[email]]
        assert (
            len(scores)
            == len(products - purchased)
            == min(10, len(buyer_counts) - len(purchased))
        )
        assert scores == sorted(scores, reverse=True)
        hits += len(products & test_purchases[email])
        baseline_hits += len(
            test_purchases[email].intersection(
                [
                    p
                    for p in popular_products[: len(purchased) + 10]
                    if p not in purchased
                ][:10]
            )
        )
    assert len(train_purchases) < 500 or hits > baseline_hits
    return hits, baseline_hits


def category_suggestions(shop, rows):
    records = {
        (r.upload_id, r.line_no): r
        for r in chain(*shop.records.values())
        if r.field_count == 3
    }
    category_sizes = Counter(chain(*_categories_by_product(shop).values()))
    assert_same_rows([row[:2] for row in rows], list(records))
    if not category_sizes:
        assert all(row[2:] == (None, None) for row in rows)
        return None
    category_names = {
        category.id: category.name.lower() for category in shop.categories
    }
    majority_class = category_names[
        min(category_sizes, key=lambda category: (-category_sizes[category], category))
    ]
    predictions_by_name = {}
    hits = 0
    baseline_hits = 0
    for upload_id, line_no, category_id, confidence in rows:
        record = records[upload_id, line_no]
        assert category_id in category_sizes and 0 <= confidence <= 1
        assert predictions_by_name.setdefault(
            record.name.lower(), (category_id, confidence)
        ) == (category_id, confidence)
        hits += category_names[category_id] in record.categories.lower().split("|")
        baseline_hits += majority_class in record.categories.lower().split("|")
    assert len(shop.products) < 500 or hits >= 3 * baseline_hits
    return hits, baseline_hits


def unpaid_order_risk(shop, rows):
    as_of_date = _latest_order_date(shop)
    scored_orders = (
        o
        for o in shop.shop_orders
        if o.contract in shop.escrow and (as_of_date - o.created_at.date()).days < 90
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(order.id, not shop.escrow[order.contract].paid) for order in scored_orders],
    )
    assert all(0 <= risk <= 1 for _, _, risk in rows)
    if len(rows) < 1000:
        return None
    unpaid_scores, paid_scores = (
        np.sort([risk for _, is_unpaid, risk in rows if is_unpaid == label])
        for label in (True, False)
    )
    auc = (
        (
            np.searchsorted(paid_scores, unpaid_scores, "left")
            + np.searchsorted(paid_scores, unpaid_scores, "right")
        ).mean()
        / 2
        / len(paid_scores)
    )
    assert auc >= 0.6
    return (auc,)


def customer_segments(shop, rows):
    orders_by_email = defaultdict(list)
    as_of_date = _latest_order_date(shop)
    for order in shop.shop_orders:
        orders_by_email[order.email.lower()].append(order)
    expected_rfm = [
        (
            email,
            (as_of_date - max(order.created_at for order in orders).date()).days,
            len(orders),
            sum(order.price for order in orders),
        )
        for email, orders in orders_by_email.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected_rfm)
    assert {row[4] for row in rows} <= set(range(5))
    distinct_points = len({row[1:4] for row in rows})
    assert len({row[1:] for row in rows}) == distinct_points
    if distinct_points < 500:
        return None
    features, labels = np.log1p(np.maximum([row[1:4] for row in rows], 0)), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    sq_distances = np.stack(
        [
            ((features - features[labels == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_id in range(5)
        ]
    )
    assigned_sq_distances = sq_distances[labels, np.arange(len(rows))]
    nearest_centroid_ratio = (assigned_sq_distances <= sq_distances.min(axis=0)).mean()
    unexplained_variance_ratio = assigned_sq_distances.sum() / (features**2).sum()
    assert nearest_centroid_ratio >= 0.95 and unexplained_variance_ratio <= 0.4
    return nearest_centroid_ratio, unexplained_variance_ratio


def category_demand_forecast(shop, rows):
    units = Counter()
    categories_by_product = _categories_by_product(shop)
    as_of_date = _latest_order_date(shop)
    for line, order in _get_sales_lines(shop):
        for category_id in categories_by_product[line.product_id]:
            units[category_id, order.created_at.date()] += line.quantity
    test_days = (
        [as_of_date - timedelta(offset) for offset in range(14)] if as_of_date else []
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(c.id, day, units[c.id, day]) for c in shop.categories for day in test_days],
    )
    categories_with_history = {
        category_id for category_id, day in units if day not in test_days
    }
    error = baseline_error = 0
    for category_id, day, actual, forecast in rows:
        assert 0 <= forecast < math.inf and (
            category_id in categories_with_history or forecast == 0
        )
        error += abs(actual - forecast)
        baseline_error += abs(
            actual
            - units[
                category_id, day - timedelta(14 if (as_of_date - day).days < 7 else 7)
            ]
        )
    assert len(shop.shop_orders) < 4000 or error < baseline_error
    return error, baseline_error


def delivery_time_estimates(shop, rows):
    last_day = max(
        (command.ts.date() for command in shop.order_commands), default=datetime.max
    )
    cutoff = datetime.combine(last_day - timedelta(9), time())
    train_hours, expected = [], []
    for order_id, state in shop.lifecycle.states.items():
        pick_up = state.accepted.get("pick_up")
        delivery = state.accepted.get("deliver")
        hours = (
            seconds_between(pick_up.ts, delivery.ts) / 3600
            if pick_up and delivery
            else None
        )
        train_hours += [hours] if hours is not None and delivery.ts < cutoff else []
        expected += (
            [(order_id, pick_up.email.lower(), hours)]
            if pick_up and pick_up.ts >= cutoff
            else []
        )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < row[3] < math.inf for row in rows)
    delivered = np.array([row[2:] for row in rows if row[2] is not None])
    if len(delivered) < 100:
        return None
    mae, baseline_mae = (
        np.abs(delivered[:, 0] - prediction).mean()
        for prediction in (delivered[:, 1], np.median(train_hours))
    )
    assert mae <= 0.9 * baseline_mae
    return mae, baseline_mae


def suspicious_account_scores(shop, rows):
    logins = (
        login
        for login in shop.account_log.outcomes
        if login.message == "Invalid credentials."
    )
    failed = Counter(login.key for login in logins)
    refused = Counter(
        call.email.lower()
        for call in shop.calls
        if call.email is not None and call.code != 200
    )
    rejected = Counter(
        command.email.lower() for command in shop.lifecycle.outcomes if command.message
    )
    emails = [row[0] for row in rows]
    assert len(set(emails)) == len(emails) and set(emails) >= {
        *failed,
        *refused,
        *rejected,
    }
    for (
        email,
        score,
        main_signal,
        failed_logins,
        refused_calls,
        _,
        rejected_commands,
        _,
    ) in rows:
        assert 0 <= score < math.inf and (main_signal or score == 0)
        assert (failed_logins, refused_calls, rejected_commands) == (
            failed[email],
            refused[email],
            rejected[email],
        )


def _is_within_tolerance(estimate: int, count: int) -> bool:
    return abs(estimate - count) <= max(2, 0.05 * count) if count else estimate == 0


def _latest_order_date(shop):
    return max((order.created_at.date() for order in shop.shop_orders), default=None)


def _get_sales_lines(shop):
    lines = (
        line
        for line in shop.order_lines
        if line.order_id in shop.order and line.product_id in shop.product
    )
    return ((line, shop.order[line.order_id]) for line in lines)


def _categories_by_product(shop) -> dict:
    category_ids = {category.id for category in shop.categories}
    categories_by_product = defaultdict(set)
    for link in shop.product_categories:
        if link.category_id in category_ids and link.product_id in shop.product:
            categories_by_product[link.product_id].add(link.category_id)
    return categories_by_product
