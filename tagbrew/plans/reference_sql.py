"""Reference SQL for the jobs, written independently of the DataFrame code.

Each constant states in plain SQL (DuckDB dialect, over views named after the shop
tables) what one job returns. The tests run both and compare the rows; the SQL is a
second reading of the same rules, not the implementation.
"""

from __future__ import annotations

# --- the member profile -------------------------------------------------------------

MEMBER_ATTRIBUTES_SQL = """
SELECT id AS member_id,
       NULLIF(phone, 'null') AS phone,
       sex,
       member_channel AS channel,
       NULLIF(mp_open_id, 'null') AS sub_open_id,
       address_default_id AS address,
       CAST(create_time AS DATE) AS reg_time
FROM shop_member
"""

_ORDER_FEATURES = """
SELECT t.member_id, t.order_time, t.order_count, t.order_money,
       coalesce(g.goods, CAST([] AS BIGINT[])) AS fav_goods
FROM (
    SELECT member_id,
           CAST(max(create_time) AS DATE) AS order_time,
           count(DISTINCT order_id) AS order_count,
           CAST(sum(pay_price) AS DECIMAL(28,2)) AS order_money
    FROM shop_order WHERE member_id IS NOT NULL GROUP BY member_id
) t
LEFT JOIN (
    SELECT mo.member_id, list_sort(list_distinct(list(oc.commodity_id))) AS goods
    FROM (SELECT DISTINCT member_id, order_id FROM shop_order WHERE member_id IS NOT NULL) mo
    JOIN order_commodity oc ON oc.order_id = mo.order_id
    WHERE oc.commodity_id IS NOT NULL
    GROUP BY mo.member_id
) g ON g.member_id = t.member_id
"""

MEMBER_ORDER_FEATURES_SQL = _ORDER_FEATURES

MEMBER_FREE_COUPON_TIME_SQL = """
SELECT member_id, CAST(max(create_time) AS DATE) AS free_coupon_time
FROM coupon_member
WHERE coupon_id = 1 AND member_id IS NOT NULL
GROUP BY member_id
"""

MEMBER_COUPON_TIMES_SQL = """
SELECT member_id, list_sort(list(CAST(create_time AS DATE))) AS coupon_times
FROM coupon_member
WHERE coupon_id IS NOT NULL AND coupon_id <> 1 AND member_id IS NOT NULL
GROUP BY member_id
"""

MEMBER_CHARGE_MONEY_SQL = """
SELECT g.member_id, CAST(sum(c.coupon_price * 0.5) AS DECIMAL(28,2)) AS charge_money
FROM coupon_member g LEFT JOIN coupon c ON c.id = g.coupon_id
WHERE g.coupon_channel = 1 AND g.member_id IS NOT NULL
GROUP BY g.member_id
"""

MEMBER_DELIVERY_OVERTIME_SQL = """
SELECT member_id,
       CAST(epoch(date_trunc('second', max(arrive_time)))
            - epoch(date_trunc('second', max(pick_time))) AS BIGINT) AS over_time
FROM delivery WHERE member_id IS NOT NULL
GROUP BY member_id
"""

MEMBER_DELIVERY_LONGEST_SQL = """
SELECT member_id,
       max(CAST(epoch(date_trunc('second', arrive_time))
                - epoch(date_trunc('second', pick_time)) AS BIGINT)) AS longest
FROM delivery WHERE member_id IS NOT NULL
GROUP BY member_id
"""

MEMBER_LATEST_FEEDBACK_SQL = """
SELECT member_id, feedback_type AS feedback
FROM (
    SELECT member_id, feedback_type,
           row_number() OVER (PARTITION BY member_id ORDER BY id DESC) AS rn
    FROM feedback WHERE member_id IS NOT NULL
) WHERE rn = 1
"""

_PROFILE_PARTS = f"""
attrs AS ({MEMBER_ATTRIBUTES_SQL}),
ord AS ({_ORDER_FEATURES}),
fct AS ({MEMBER_FREE_COUPON_TIME_SQL}),
cts AS ({MEMBER_COUPON_TIMES_SQL}),
chg AS ({MEMBER_CHARGE_MONEY_SQL}),
dlv AS ({MEMBER_DELIVERY_OVERTIME_SQL}),
fbk AS ({MEMBER_LATEST_FEEDBACK_SQL})
"""

_PROFILE_SELECT = """
SELECT a.member_id, a.phone, a.sex, a.channel, a.sub_open_id, a.address, a.reg_time,
       o.order_count, o.order_time, o.order_money, o.fav_goods,
       f.free_coupon_time, c.coupon_times, h.charge_money, d.over_time, b.feedback
FROM attrs a
LEFT JOIN ord o ON o.member_id = a.member_id
LEFT JOIN fct f ON f.member_id = a.member_id
LEFT JOIN cts c ON c.member_id = a.member_id
LEFT JOIN chg h ON h.member_id = a.member_id
LEFT JOIN dlv d ON d.member_id = a.member_id
LEFT JOIN fbk b ON b.member_id = a.member_id
"""

#: WITH clause defining ``profile``; other queries append their SELECT.
PROFILE_WITH = f"WITH {_PROFILE_PARTS}, profile AS ({_PROFILE_SELECT})\n"

MEMBER_PROFILE_SQL = PROFILE_WITH + "SELECT * FROM profile"

MEMBER_PROFILE_FAN_OUT_SQL = f"""
WITH {_PROFILE_PARTS}
SELECT a.member_id, a.phone, a.sex, a.channel, a.sub_open_id, a.address, a.reg_time,
       o.order_count, o.order_time, o.order_money, o.fav_goods,
       CAST(g.create_time AS DATE) AS free_coupon_time, c.coupon_times, h.charge_money,
       d.over_time, r.feedback_type AS feedback
FROM attrs a
LEFT JOIN ord o ON o.member_id = a.member_id
LEFT JOIN (SELECT member_id, create_time FROM coupon_member WHERE coupon_id = 1) g
       ON g.member_id = a.member_id
LEFT JOIN cts c ON c.member_id = a.member_id
LEFT JOIN chg h ON h.member_id = a.member_id
LEFT JOIN dlv d ON d.member_id = a.member_id
LEFT JOIN feedback r ON r.member_id = a.member_id
"""

PROFILE_REFRESH_SQL = """
SELECT count(*) AS total, count(id) AS written, count(*) - count(id) AS failed FROM shop_member
"""

# --- audiences ----------------------------------------------------------------------

AUDIENCE_SELECT_SQL = PROFILE_WITH + """
, scored AS (
    SELECT member_id,
           (CASE WHEN channel = 3 THEN 1 ELSE 0 END
            + CASE WHEN order_count >= 2 THEN 1 ELSE 0 END
            + CASE WHEN list_contains(fav_goods, 17) THEN 1 ELSE 0 END) AS tags_met,
           sub_open_id IS NULL OR coalesce(feedback = 4, false) AS excluded
    FROM profile
)
SELECT member_id, CAST(tags_met AS INTEGER) AS tags_met
FROM scored WHERE tags_met > 0 AND NOT excluded
"""

AUDIENCE_PAGE_SQL = PROFILE_WITH + """
, scored AS (
    SELECT member_id, phone,
           (CASE WHEN channel = 3 THEN 1 ELSE 0 END
            + CASE WHEN order_count >= 2 THEN 1 ELSE 0 END
            + CASE WHEN list_contains(fav_goods, 17) THEN 1 ELSE 0 END) AS tags_met,
           sub_open_id IS NULL OR coalesce(feedback = 4, false) AS excluded
    FROM profile
), ranked AS (
    SELECT member_id, phone, CAST(tags_met AS INTEGER) AS tags_met,
           row_number() OVER (ORDER BY tags_met DESC, member_id) AS position
    FROM scored WHERE tags_met > 0 AND NOT excluded
)
SELECT member_id, phone, tags_met, position FROM ranked WHERE position BETWEEN 101 AND 1100
"""

AUDIENCE_NOT_MATCH_SQL = PROFILE_WITH + """
SELECT member_id FROM profile
WHERE NOT coalesce(sex = 1, false) AND NOT coalesce(list_contains(fav_goods, 4), false)
"""

AUDIENCE_RANGE_BAND_SQL = PROFILE_WITH + """
, scored AS (
    SELECT member_id,
           (CASE WHEN order_money BETWEEN 50 AND 100 THEN 1 ELSE 0 END
            + CASE WHEN charge_money <= 20 THEN 1 ELSE 0 END
            + CASE WHEN over_time >= 1800 THEN 1 ELSE 0 END) AS tags_met
    FROM profile
)
SELECT member_id, CAST(tags_met AS INTEGER) AS tags_met FROM scored WHERE tags_met > 0
"""

AUDIENCE_EXISTS_SQL = PROFILE_WITH + """
, scored AS (
    SELECT member_id,
           (CASE WHEN len(list_filter(fav_goods, lambda x: x IS NOT NULL)) > 0 THEN 1 ELSE 0 END
            + CASE WHEN free_coupon_time IS NOT NULL THEN 1 ELSE 0 END) AS tags_met,
           feedback IS NOT NULL AS excluded
    FROM profile
)
SELECT member_id, CAST(tags_met AS INTEGER) AS tags_met
FROM scored WHERE tags_met > 0 AND NOT excluded
"""

AUDIENCE_EXPORT_SQL = PROFILE_WITH + """
, scored AS (
    SELECT member_id, phone,
           (CASE WHEN order_count >= 2 THEN 1 ELSE 0 END
            + CASE WHEN list_contains(fav_goods, 4) THEN 1 ELSE 0 END) AS tags_met
    FROM profile
)
SELECT member_id, phone, CAST(tags_met AS INTEGER) AS tags_met,
       '[' || CAST(member_id AS VARCHAR) || ',' || coalesce(phone, 'null') || ']' AS line
FROM scored WHERE tags_met > 0
ORDER BY tags_met DESC, member_id
LIMIT 1000
"""


def _preset_conditions() -> list[tuple[str, str, str]]:
    """(tag_group, tag, SQL condition over ``profile``) for the 77 preset tags."""
    today = "DATE '2019-11-30'"
    out = [("sex", v, f"sex = {v}") for v in ("1", "2", "-1")]
    out += [("channel", str(v), f"channel = {v}") for v in range(1, 6)]
    out += [
        ("engagement", "registered", "reg_time IS NOT NULL"),
        ("engagement", "incomplete", "address = -1"),
        ("engagement", "free_coupon", "free_coupon_time IS NOT NULL"),
        ("engagement", "order_once", "order_count = 1"),
        ("engagement", "order_again", "order_count >= 2"),
        ("subscription", "follows", "sub_open_id IS NOT NULL"),
        ("subscription", "not_follows", "sub_open_id IS NULL"),
    ]
    out += [("registered_recently", str(n), f"reg_time >= {today} - {n}") for n in range(1, 8)]
    out += [("ordered_recently", str(n), f"order_time >= {today} - {n}") for n in range(1, 8)]
    out += [("free_coupon_expired", str(n), f"free_coupon_time = {today} - {8 + n}") for n in range(1, 8)]
    out += [
        ("coupon_expired", str(n), f"list_contains(coupon_times, {today} - {8 + n})")
        for n in (1, 3, 5, 7)
    ]
    bands = ((10, 50), (50, 100), (100, 200), (200, 500), (500, 1000))
    out += [("top_up", f"{lo}-{hi}", f"charge_money BETWEEN {lo} AND {hi}") for lo, hi in bands]
    out += [("spend", f"{lo}-{hi}", f"order_money BETWEEN {lo} AND {hi}") for lo, hi in bands]
    for group, lo, hi in (("coffee", 1, 4), ("juice", 5, 9), ("snacks", 10, 14), ("merchandise", 15, 19)):
        out += [(group, str(i), f"list_contains(fav_goods, {i})") for i in range(lo, hi + 1)]
    out += [("slow_delivery", str(s), f"over_time >= {s}") for s in (900, 1800, 2700, 3600)]
    out += [("feedback", str(v), f"feedback = {v}") for v in range(1, 5)]
    return out


PRESET_TAG_MEMBERS_SQL = PROFILE_WITH + "\nUNION ALL\n".join(
    f"SELECT member_id, '{g}' AS tag_group, '{t}' AS tag FROM profile WHERE coalesce({c}, false)"
    for g, t, c in _preset_conditions()
)

PRESET_TAG_SIZES_SQL = PROFILE_WITH + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS tag_group, '{t}' AS tag, count(*) FILTER (WHERE coalesce({c}, false)) AS members FROM profile"
    for g, t, c in _preset_conditions()
)

CHANNEL_SPEND_SUMMARY_SQL = PROFILE_WITH + """
SELECT channel, count(*) AS members, count(order_count) AS buyers,
       CAST(sum(order_count) AS BIGINT) AS orders,
       CAST(sum(coalesce(order_money, 0)) AS DECIMAL(38,2)) AS spend,
       CASE WHEN count(order_count) = 0 THEN NULL
            ELSE CAST(sum(coalesce(order_money, 0)) AS DOUBLE) / count(order_count) END AS spend_per_buyer
FROM profile GROUP BY channel
"""

# --- dashboard ----------------------------------------------------------------------

MEMBERS_BY_SEX_SQL = "SELECT sex, count(*) AS member_count FROM shop_member GROUP BY sex"

MEMBERS_BY_CHANNEL_SQL = (
    "SELECT member_channel AS channel, count(*) AS member_count FROM shop_member GROUP BY member_channel"
)

SUBSCRIPTION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE mp_open_id IS NOT NULL AND mp_open_id <> 'null') AS sub_count,
       count(*) FILTER (WHERE mp_open_id IS NULL OR mp_open_id = 'null') AS unsub_count
FROM shop_member
"""

MEMBER_HEAT_SQL = """
SELECT
  (SELECT count(*) FROM shop_member WHERE phone IS NULL OR phone = 'null') AS reg,
  (SELECT count(*) FROM shop_member WHERE phone IS NOT NULL AND phone <> 'null') AS complete,
  (SELECT count(*) FROM (SELECT member_id FROM shop_order WHERE member_id IS NOT NULL
                         GROUP BY member_id HAVING count(*) = 1)) AS order_once,
  (SELECT count(*) FROM (SELECT member_id FROM shop_order WHERE member_id IS NOT NULL
                         GROUP BY member_id HAVING count(*) >= 2)) AS order_again,
  (SELECT count(DISTINCT member_id) FROM coupon_member) AS coupon
"""

MEMBER_OVERVIEW_SQL = """
SELECT
  (SELECT list({'sex': sex, 'member_count': n} ORDER BY sex NULLS FIRST)
     FROM (SELECT sex, count(*) AS n FROM shop_member GROUP BY sex)) AS by_sex,
  (SELECT list({'channel': member_channel, 'member_count': n} ORDER BY member_channel NULLS FIRST)
     FROM (SELECT member_channel, count(*) AS n FROM shop_member GROUP BY member_channel)) AS by_channel,
  s.sub_count, s.unsub_count, h.reg, h.complete, h.order_once, h.order_again, h.coupon
FROM (""" + SUBSCRIPTION_COUNTS_SQL + ") s, (" + MEMBER_HEAT_SQL + ") h"

DEMOGRAPHIC_SHARES_SQL = """
WITH n AS (SELECT count(*) AS total FROM shop_member),
rows AS (
  SELECT 'sex' AS dimension, CAST(sex AS VARCHAR) AS value, count(*) AS count FROM shop_member GROUP BY sex
  UNION ALL
  SELECT 'channel', CAST(member_channel AS VARCHAR), count(*) FROM shop_member GROUP BY member_channel
  UNION ALL
  SELECT 'subscription', 'follows', count(*) FILTER (WHERE mp_open_id IS NOT NULL AND mp_open_id <> 'null') FROM shop_member
  UNION ALL
  SELECT 'subscription', 'not_follows', count(*) FILTER (WHERE mp_open_id IS NULL OR mp_open_id = 'null') FROM shop_member
)
SELECT dimension, value, count,
       CASE WHEN n.total = 0 THEN NULL ELSE 100.0 * count / n.total END AS percent
FROM rows, n
"""

WEEKLY_REGISTRATIONS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS reg_count FROM shop_member
WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-23 00:00:00'
GROUP BY 1
"""

WEEKLY_ORDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS order_count FROM shop_order
WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-23 00:00:00'
GROUP BY 1
"""

FREE_COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS free_count FROM coupon_member
WHERE coupon_id = 1 AND coupon_channel = 2 AND create_time >= TIMESTAMP '2019-11-23 00:00:00'
GROUP BY 1
"""

COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS coupon_count FROM coupon_member
WHERE coupon_id IS NOT NULL AND coupon_id <> 1 AND create_time >= TIMESTAMP '2019-11-23 00:00:00'
GROUP BY 1
"""

COUPON_EXPIRY_SQL = """
SELECT CAST(d AS INTEGER) AS days_left, count(*) AS coupon_count FROM (
  SELECT date_diff('day', DATE '2019-11-30', CAST(create_time AS DATE) + 8) AS d
  FROM coupon_member WHERE coupon_id IS NOT NULL AND coupon_id <> 1
) WHERE d IN (1, 3, 5, 7) GROUP BY d
"""

FREE_COUPON_EXPIRY_SQL = """
SELECT CAST(d AS INTEGER) AS days_left, count(*) AS free_count FROM (
  SELECT date_diff('day', DATE '2019-11-30', CAST(create_time AS DATE) + 8) AS d
  FROM coupon_member WHERE coupon_id = 1 AND coupon_channel = 2
) WHERE d BETWEEN 1 AND 7 GROUP BY d
"""

_WEEK_ON_WEEK = """
WITH n AS (SELECT * FROM range(1, 8) t(days_ago)),
c AS (SELECT date_diff('day', CAST(create_time AS DATE), DATE '2019-11-30') AS d, count(*) AS k
      FROM {table} WHERE create_time IS NOT NULL GROUP BY 1)
SELECT CAST(n.days_ago AS INTEGER) AS days_ago,
       coalesce(cur.k, 0) AS current_count, coalesce(prev.k, 0) AS previous_count
FROM n LEFT JOIN c cur ON cur.d = n.days_ago LEFT JOIN c prev ON prev.d = n.days_ago + 7
"""

WEEK_ON_WEEK_REGISTRATIONS_SQL = _WEEK_ON_WEEK.format(table="shop_member")
WEEK_ON_WEEK_ORDERS_SQL = _WEEK_ON_WEEK.format(table="shop_order")

DAILY_MEMBERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS reg_count, max(id) AS member_count
FROM shop_member WHERE create_time >= TIMESTAMP '2019-11-22 00:00:00' GROUP BY 1
"""

DAILY_GMV_SQL = """
SELECT CAST(create_time AS DATE) AS day, max(order_id) AS order_count,
       CAST(sum(origin_price) AS DECIMAL(28,2)) AS gmv
FROM shop_order WHERE create_time >= TIMESTAMP '2019-11-22 00:00:00' GROUP BY 1
"""

GROWTH_SERIES_SQL = f"""
WITH m AS ({DAILY_MEMBERS_SQL}),
o AS ({DAILY_GMV_SQL}),
opening AS (SELECT coalesce(sum(origin_price), 0) AS v FROM shop_order
            WHERE create_time < TIMESTAMP '2019-11-22 00:00:00')
SELECT m.day, m.reg_count, m.member_count, o.order_count,
       CAST(opening.v + sum(o.gmv) OVER (ORDER BY m.day) AS DECIMAL(38,2)) AS gmv
FROM m JOIN o ON o.day = m.day, opening
"""

GROWTH_SERIES_EXACT_SQL = """
WITH last AS (
  SELECT greatest(DATE '2019-11-30',
                  coalesce(CAST(greatest((SELECT max(create_time) FROM shop_member),
                                         (SELECT max(create_time) FROM shop_order)) AS DATE),
                           DATE '2019-11-30')) AS d
),
days AS (SELECT CAST(generate_series AS DATE) AS day
         FROM last, generate_series(DATE '2019-11-22', last.d, INTERVAL 1 DAY))
SELECT days.day,
  (SELECT count(*) FROM shop_member WHERE CAST(create_time AS DATE) = days.day) AS reg_count,
  (SELECT count(*) FROM shop_member WHERE create_time < days.day + INTERVAL 1 DAY) AS member_count,
  (SELECT count(DISTINCT order_id) FROM shop_order WHERE create_time < days.day + INTERVAL 1 DAY) AS order_count,
  (SELECT CAST(coalesce(sum(origin_price), 0) AS DECIMAL(38,2)) FROM shop_order
     WHERE create_time < days.day + INTERVAL 1 DAY) AS gmv
FROM days
"""

FUNNEL_MEMBERS_SQL = """
WITH done AS (SELECT member_id, count(*) AS k FROM shop_order
              WHERE order_status = 2 AND member_id IS NOT NULL GROUP BY member_id)
SELECT 'order' AS stage, member_id FROM done
UNION ALL SELECT 'order_again', member_id FROM done WHERE k > 1
UNION ALL SELECT 'charge_coupon', member_id FROM done WHERE k > 1
  AND member_id IN (SELECT member_id FROM coupon_member WHERE coupon_channel = 1)
"""

_FUNNEL = f"""
WITH lower AS ({FUNNEL_MEMBERS_SQL}),
steps AS (SELECT * FROM (VALUES (1, 'present'), (2, 'click'), (3, 'add_cart'),
                                (4, 'order'), (5, 'order_again'), (6, 'charge_coupon')) v(step, stage)),
counts AS (
  SELECT stage, count(DISTINCT member_id) AS members FROM behavior
  WHERE stage IN ('present', 'click', 'add_cart') AND member_id IS NOT NULL GROUP BY stage
  UNION ALL
  SELECT stage, count(*) FROM lower GROUP BY stage
),
funnel AS (
  SELECT CAST(steps.step AS INTEGER) AS step, steps.stage, coalesce(counts.members, 0) AS members
  FROM steps LEFT JOIN counts ON counts.stage = steps.stage
)
"""

CONVERSION_FUNNEL_SQL = _FUNNEL + "SELECT step, stage, members FROM funnel"

FUNNEL_RATES_SQL = _FUNNEL + """
SELECT step, stage, members,
       CASE WHEN first.m = 0 THEN NULL ELSE 100.0 * members / first.m END AS percent
FROM funnel, (SELECT members AS m FROM funnel WHERE step = 1) first
"""

# --- search log ---------------------------------------------------------------------

SEARCH_LOG_PARSE_SQL = """
WITH f AS (
  SELECT value, string_split(value, chr(9)) AS parts FROM search_log
), g AS (
  SELECT value, parts[3] AS term, parts[4] AS f3 FROM f
), h AS (
  SELECT value, term,
         CASE WHEN f3 IS NULL THEN NULL WHEN strpos(f3, ' ') > 0
              THEN substr(f3, 1, strpos(f3, ' ') - 1) ELSE f3 END AS rank_text,
         CASE WHEN strpos(f3, ' ') > 0 THEN substr(f3, strpos(f3, ' ') + 1) END AS click_text
  FROM g
)
SELECT value, term, rank_text, click_text,
       CASE WHEN regexp_full_match(rank_text, '[0-9]+') THEN TRY_CAST(rank_text AS INTEGER) END AS rank,
       CASE WHEN regexp_full_match(click_text, '[0-9]+') THEN TRY_CAST(click_text AS INTEGER) END AS click
FROM h
"""

TERM_COUNTS_SQL = """
SELECT string_split(value, chr(9))[3] AS term, count(*) AS searches
FROM search_log WHERE string_split(value, chr(9))[3] IS NOT NULL GROUP BY 1
"""

SEARCH_LOG_TOP_TERMS_SQL = TERM_COUNTS_SQL + " ORDER BY searches DESC, term LIMIT 10"

SEARCH_LOG_HIT_RATE_SQL = f"""
WITH p AS ({SEARCH_LOG_PARSE_SQL})
SELECT count(*) FILTER (WHERE rank IS NOT NULL AND rank = click) AS hit, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE rank IS NOT NULL AND rank = click) AS DOUBLE) / count(*) END AS rate
FROM p
"""

SEARCH_LOG_HIT_RATE_TEXT_SQL = f"""
WITH p AS ({SEARCH_LOG_PARSE_SQL})
SELECT count(*) FILTER (WHERE rank_text IS NOT NULL AND rank_text = click_text) AS hit, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE rank_text IS NOT NULL AND rank_text = click_text) AS DOUBLE)
                 / count(*) END AS rate
FROM p
"""

SEARCH_HITS_BY_RANK_SQL = f"""
WITH p AS ({SEARCH_LOG_PARSE_SQL})
SELECT rank, count(*) AS lines, count(*) FILTER (WHERE click = rank) AS hits,
       CAST(count(*) FILTER (WHERE click = rank) AS DOUBLE) / count(*) AS hit_rate
FROM p WHERE rank IS NOT NULL GROUP BY rank
"""

SEARCH_USER_ACTIVITY_SQL = """
SELECT parts[2] AS user_id, count(*) AS searches, count(DISTINCT parts[3]) AS distinct_terms
FROM (SELECT string_split(value, chr(9)) AS parts FROM search_log)
WHERE parts[2] IS NOT NULL GROUP BY 1
"""


# --- analyses -----------------------------------------------------------------------

CATEGORY_BUYERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, member_id FROM shop_order),
l AS (
  SELECT order_id,
         CASE WHEN commodity_id BETWEEN 1 AND 4 THEN 'coffee'
              WHEN commodity_id BETWEEN 5 AND 9 THEN 'juice'
              WHEN commodity_id BETWEEN 10 AND 14 THEN 'snacks'
              WHEN commodity_id BETWEEN 15 AND 19 THEN 'merchandise'
              ELSE 'unknown' END AS category
  FROM order_commodity WHERE commodity_id IS NOT NULL
)
SELECT l.category, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       count(DISTINCT o.member_id) AS buyers
FROM l JOIN o ON o.order_id = l.order_id
GROUP BY l.category
"""

COMMODITY_PAIR_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT order_id, commodity_id FROM order_commodity
           WHERE commodity_id IS NOT NULL AND order_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b)
SELECT x.commodity_id AS commodity_a, y.commodity_id AS commodity_b, count(*) AS orders,
       count(*) / max(n.n) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.commodity_id < y.commodity_id, n
GROUP BY 1, 2
"""

REGISTRATION_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT id, CAST(date_trunc('month', create_time) AS DATE) AS cm FROM shop_member
  WHERE create_time >= TIMESTAMP '2019-06-01 00:00:00' AND create_time < TIMESTAMP '2019-12-01 00:00:00'
),
sizes AS (SELECT cm, count(*) AS cohort_size FROM m GROUP BY cm),
grid AS (
  SELECT cm, cohort_size, k FROM sizes, range(0, 24) r(k)
  WHERE cm + to_months(CAST(k AS INTEGER)) <= DATE '2019-11-01'
),
om AS (
  SELECT DISTINCT member_id, CAST(date_trunc('month', create_time) AS DATE) AS om FROM shop_order
  WHERE member_id IS NOT NULL AND create_time IS NOT NULL
),
act AS (
  SELECT m.cm, date_diff('month', m.cm, om.om) AS k, count(DISTINCT m.id) AS active
  FROM m JOIN om ON om.member_id = m.id WHERE om.om >= m.cm GROUP BY 1, 2
)
SELECT strftime(grid.cm, '%Y-%m') AS cohort, CAST(grid.k AS INTEGER) AS months_after,
       grid.cohort_size, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / grid.cohort_size AS rate
FROM grid LEFT JOIN act ON act.cm = grid.cm AND act.k = grid.k
"""

DELIVERY_DELAY_DAILY_SQL = """
SELECT CAST(pick_time AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE arrive_time IS NULL) AS open,
       count(*) FILTER (WHERE s >= 900) AS over_900,
       count(*) FILTER (WHERE s >= 1800) AS over_1800,
       count(*) FILTER (WHERE s >= 2700) AS over_2700,
       count(*) FILTER (WHERE s >= 3600) AS over_3600
FROM (SELECT pick_time, arrive_time,
             epoch(date_trunc('second', arrive_time)) - epoch(date_trunc('second', pick_time)) AS s
      FROM delivery WHERE pick_time IS NOT NULL)
GROUP BY 1
"""

ORPHAN_FACTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS null_keys,
       count(*) FILTER (WHERE {col} IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_col} = t.{col})) AS unknown_keys
FROM {table} t"""
    for table, col, ref, ref_col in (
        ("shop_order", "member_id", "shop_member", "id"),
        ("coupon_member", "member_id", "shop_member", "id"),
        ("delivery", "member_id", "shop_member", "id"),
        ("feedback", "member_id", "shop_member", "id"),
        ("behavior", "member_id", "shop_member", "id"),
        ("order_commodity", "order_id", "shop_order", "order_id"),
    )
)

COUPON_GRANT_TO_ORDER_SQL = """
WITH g AS (SELECT member_id, coupon_id, create_time AS t FROM coupon_member WHERE coupon_id IS NOT NULL),
conv AS (
  SELECT DISTINCT g.coupon_id, g.member_id FROM g JOIN shop_order o
    ON o.member_id = g.member_id AND o.order_status = 2
   AND o.create_time >= g.t AND o.create_time < g.t + INTERVAL 8 DAY
),
agg AS (SELECT coupon_id, count(*) AS grants, count(DISTINCT member_id) AS granted_members
        FROM g GROUP BY coupon_id),
c AS (SELECT coupon_id, count(*) AS converted FROM conv GROUP BY coupon_id)
SELECT agg.coupon_id, grants, granted_members, coalesce(converted, 0) AS converted,
       coalesce(converted, 0) / granted_members AS rate
FROM agg LEFT JOIN c ON c.coupon_id = agg.coupon_id
"""

MEMBER_RFM_SCORES_SQL = """
WITH o AS (
  SELECT DISTINCT member_id, order_id, create_time, pay_price FROM shop_order
  WHERE order_status = 2 AND create_time < TIMESTAMP '2019-11-30 00:00:00'
    AND member_id IN (SELECT id FROM shop_member)
),
b AS (
  SELECT member_id,
         CAST(date_diff('day', CAST(max(create_time) AS DATE), DATE '2019-11-30') AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         CAST(sum(coalesce(pay_price, 0)) AS DECIMAL(28,2)) AS monetary
  FROM o GROUP BY member_id
),
n AS (SELECT count(*) AS n FROM b),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS lr,
            rank() OVER (ORDER BY frequency) - 1 AS lf,
            rank() OVER (ORDER BY monetary) - 1 AS lm
  FROM b
)
SELECT member_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * lr / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * lf / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * lm / n.n) AS INTEGER) AS m_score
FROM r, n
"""

MEMBER_ACTIVE_MONTHS_SQL = """
WITH s AS (
  SELECT m.id AS member_id,
         CAST(date_trunc('month', min(m.create_time)) AS TIMESTAMP) AS a,
         CAST(date_trunc('month', max(o.create_time)) AS TIMESTAMP) AS b
  FROM shop_member m JOIN shop_order o ON o.member_id = m.id
  WHERE m.create_time IS NOT NULL AND o.create_time IS NOT NULL
  GROUP BY m.id
)
SELECT member_id, strftime(unnest(generate_series(a, b, INTERVAL 1 MONTH)), '%Y-%m') AS month
FROM s WHERE a <= b
"""

# --- calendar -----------------------------------------------------------------------

ORDERS_RELATIVE_PERIOD_SQL = """
SELECT * FROM shop_order
WHERE create_time >= TIMESTAMP '2019-10-30 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
"""

ORDERS_CALENDAR_WEEK_SQL = """
SELECT order_id, create_time, DATE '2019-11-18' AS week_start, DATE '2019-11-24' AS week_end
FROM shop_order WHERE CAST(create_time AS DATE) BETWEEN DATE '2019-11-18' AND DATE '2019-11-24'
"""

ORDER_CALENDAR_COLUMNS_SQL = """
SELECT order_id, create_time, CAST(create_time AS DATE) AS day,
       strftime(create_time, '%Y-%m-%d') AS day_text,
       CAST(day(create_time) AS INTEGER) AS day_of_month,
       CAST(day(last_day(create_time)) AS INTEGER) AS days_in_month,
       CAST(date_trunc('month', create_time) AS DATE) AS month_start
FROM shop_order
"""

# --- user documents and validation --------------------------------------------------

_BOUND_DOCS = """
WITH p AS (
  SELECT doc_id, source, json_valid(source) AS valid,
         CASE WHEN json_valid(source) THEN json_type(source) END AS t
  FROM user_doc
), q AS (
  SELECT doc_id, source, valid, coalesce(t = 'OBJECT', false) AS is_object,
         CASE WHEN t = 'OBJECT' THEN json_type(source, '$.name') END AS name_t,
         CASE WHEN t = 'OBJECT' THEN json_type(source, '$.age') END AS age_t
  FROM p
), docs AS (
  SELECT doc_id, source, valid, is_object,
         CASE WHEN name_t = 'VARCHAR' THEN json_extract_string(source, '$.name') END AS name,
         CASE WHEN age_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.age') AS BIGINT)
              WHEN age_t = 'VARCHAR' AND regexp_full_match(json_extract_string(source, '$.age'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(source, '$.age') AS BIGINT) END AS age
  FROM q
)
"""

USER_DOC_READ_ALL_SQL = _BOUND_DOCS + "SELECT doc_id, name, age, valid, source FROM docs"

USER_DOC_WRITE_SQL = _BOUND_DOCS + "SELECT doc_id, name, age FROM docs WHERE is_object"

USER_DOC_BOOL_QUERY_SQL = _BOUND_DOCS + """
SELECT doc_id, source, name, age FROM docs
WHERE is_object AND (
  coalesce(list_has_any(regexp_extract_all(lower(name), '[\\p{L}\\p{Nd}_]+'), ['bao', 'lu']), false)
  OR coalesce(age BETWEEN 20 AND 30, false))
"""

RAW_TABLE_VALIDATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({cond})) AS rows_valid,
       count(*) FILTER (WHERE {cond}) AS rows_quarantined
FROM {table}"""
    for table, cond in (
        ("shop_member", "id IS NULL"),
        ("shop_order", "order_id IS NULL OR member_id IS NULL"),
        ("order_commodity", "order_id IS NULL"),
        ("coupon", "id IS NULL"),
        ("coupon_member", "member_id IS NULL"),
        ("delivery", "member_id IS NULL"),
        ("feedback", "id IS NULL OR member_id IS NULL"),
        ("behavior", "event_id IS NULL OR member_id IS NULL"),
    )
)

# --- streams (their final results equal these batch queries) -----------------------

BEHAVIOR_STREAM_INGEST_SQL = "SELECT DISTINCT event_id, member_id, stage, ts FROM behavior"

BEHAVIOR_FUNNEL_STREAM_SQL = """
SELECT s.stage, count(DISTINCT b.member_id) AS members
FROM (VALUES ('present'), ('click'), ('add_cart')) s(stage)
LEFT JOIN behavior b ON b.stage = s.stage AND b.member_id IS NOT NULL
GROUP BY s.stage
"""

SEARCH_TERM_COUNTS_STREAM_SQL = TERM_COUNTS_SQL

DAILY_GMV_STREAM_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS orders,
       CAST(sum(origin_price) AS DECIMAL(28,2)) AS gmv
FROM (SELECT DISTINCT * FROM shop_order) GROUP BY 1
"""

REGISTRATION_COUNTS_STREAM_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS reg_count
FROM shop_member WHERE create_time IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_MEMBERS_SQL = """
WITH e AS (SELECT member_id, ts FROM behavior WHERE member_id IS NOT NULL AND ts IS NOT NULL),
a AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT member_id) AS active_members FROM e GROUP BY 1),
f AS (SELECT day, count(*) AS first_time_members
      FROM (SELECT member_id, CAST(min(ts) AS DATE) AS day FROM e GROUP BY member_id) GROUP BY day)
SELECT a.day, a.active_members, coalesce(f.first_time_members, 0) AS first_time_members
FROM a LEFT JOIN f ON f.day = a.day
"""

DELIVERY_SLA_BY_MEMBER_SQL = """
SELECT member_id, runs, slow_runs, CASE WHEN runs > 0 THEN slow_runs::DOUBLE / runs END AS slow_share
FROM (
  SELECT member_id, count(s) AS runs, count(*) FILTER (s >= 1800) AS slow_runs
  FROM (SELECT member_id, date_diff('second', date_trunc('second', pick_time), date_trunc('second', arrive_time)) AS s FROM delivery)
  WHERE member_id IS NOT NULL GROUP BY member_id)
"""

COUPON_REDEMPTION_SQL = """
SELECT g.member_id, g.coupon_id, g.create_time AS grant_time, EXISTS (
  SELECT 1 FROM order_coupon u JOIN shop_order o ON o.order_id = u.order_id AND o.order_status = 2
  WHERE u.member_id = g.member_id AND u.coupon_id = g.coupon_id AND u.grant_time = g.create_time
    AND o.create_time >= u.grant_time AND o.create_time < u.grant_time + INTERVAL 8 DAY) AS redeemed
FROM (SELECT DISTINCT member_id, coupon_id, create_time FROM coupon_member) g
"""


UNUSED_COUPON_REMINDERS_SQL = """
SELECT m.id AS member_id, nullif(m.phone, 'null') AS phone, list_sort(list(DISTINCT g.coupon_id)) AS coupon_ids
FROM shop_member m JOIN coupon_member g ON g.member_id = m.id
WHERE g.create_time >= TIMESTAMP '2019-11-23' AND g.create_time < TIMESTAMP '2019-11-24' AND g.coupon_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM order_coupon u JOIN shop_order o ON o.order_id = u.order_id AND o.order_status = 2
    WHERE u.member_id = g.member_id AND u.coupon_id = g.coupon_id AND u.grant_time = g.create_time
      AND o.create_time >= u.grant_time AND o.create_time < u.grant_time + INTERVAL 8 DAY
      AND o.create_time < TIMESTAMP '2019-11-30')
GROUP BY m.id, m.phone
"""


CAMPAIGN_UPLIFT_SQL = """
WITH campaigns AS (
  SELECT DISTINCT coupon_id, CAST(create_time AS DATE) AS day FROM coupon_member
  WHERE coupon_id IS NOT NULL AND coupon_id <> 1 AND coupon_channel = 2),
grants AS (
  SELECT DISTINCT coupon_id, CAST(create_time AS DATE) AS day, member_id, true AS got FROM coupon_member WHERE coupon_channel = 2),
order_days AS (SELECT DISTINCT member_id, CAST(create_time AS DATE) AS bought FROM shop_order WHERE order_status = 2),
buyers AS (
  SELECT DISTINCT c.day, o.member_id, true AS buys FROM (SELECT DISTINCT day FROM campaigns) c
  JOIN order_days o ON o.bought BETWEEN c.day + 1 AND c.day + 7),
compared AS (
  SELECT c.coupon_id, c.day, m.id, coalesce(g.got, false) AS got, coalesce(b.buys, false) AS buys
  FROM campaigns c LEFT JOIN shop_member m ON m.create_time IS NULL OR m.create_time < c.day
  LEFT JOIN grants g ON g.coupon_id = c.coupon_id AND g.day = c.day AND g.member_id = m.id
  LEFT JOIN buyers b ON b.day = c.day AND b.member_id = m.id),
counts AS (
  SELECT coupon_id, day, count(id) FILTER (WHERE got) AS reached, count(id) FILTER (WHERE got AND buys) AS reached_buyers,
         count(id) FILTER (WHERE NOT got) AS others, count(id) FILTER (WHERE NOT got AND buys) AS other_buyers
  FROM compared GROUP BY coupon_id, day)
SELECT *, CASE WHEN reached > 0 AND others > 0 THEN reached_buyers / reached - other_buyers / others END AS uplift FROM counts
"""


OPEN_COUPONS_DAILY_SQL = """
WITH g AS (
  SELECT member_id, coupon_id, CAST(create_time AS DATE) AS granted, (
    SELECT CAST(min(o.create_time) AS DATE) FROM order_coupon u JOIN shop_order o ON o.order_id = u.order_id AND o.order_status = 2
    WHERE u.member_id = d.member_id AND u.coupon_id = d.coupon_id AND u.grant_time = d.create_time
      AND o.create_time >= u.grant_time AND o.create_time < u.grant_time + INTERVAL 8 DAY) AS redeemed
  FROM (SELECT DISTINCT member_id, coupon_id, create_time FROM coupon_member) d),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT unnest(generate_series(min(granted), DATE '2019-11-29', INTERVAL 1 DAY)) AS d FROM g))
SELECT day,
  (SELECT count(*) FROM g WHERE granted = day) AS granted,
  (SELECT count(*) FROM g WHERE redeemed = day) AS redeemed,
  (SELECT count(*) FROM g WHERE redeemed IS NULL AND granted + 8 = day) AS expired,
  (SELECT count(*) FROM g WHERE granted <= day AND coalesce(redeemed, granted + 8) > day) AS open_coupons,
  (SELECT CAST(coalesce(sum(c.coupon_price), 0) AS DECIMAL(28,2)) FROM g JOIN coupon c ON c.id = g.coupon_id
   WHERE granted <= day AND coalesce(redeemed, granted + 8) > day) AS open_value
FROM days
"""


COMPLAINTS_BY_PRODUCT_SQL = """
WITH orders AS (SELECT DISTINCT order_id, member_id, create_time FROM shop_order WHERE order_status = 2),
about AS (
  SELECT f.feedback_type, (
    SELECT o.order_id FROM orders o WHERE o.member_id = f.member_id AND o.create_time <= t.create_time
    ORDER BY o.create_time DESC, o.order_id DESC LIMIT 1) AS order_id
  FROM feedback f JOIN feedback_time t ON t.feedback_id = f.id),
lines AS (
  SELECT DISTINCT order_id, commodity_id FROM order_commodity
  WHERE commodity_id IS NOT NULL AND order_id IN (SELECT order_id FROM orders))
SELECT l.commodity_id, count(DISTINCT l.order_id) AS orders,
  count(DISTINCT l.order_id) FILTER (WHERE a.feedback_type = 1) AS damaged,
  count(DISTINCT l.order_id) FILTER (WHERE a.feedback_type = 2) AS missing_item,
  count(DISTINCT l.order_id) FILTER (WHERE a.feedback_type = 3) AS wrong_item,
  count(DISTINCT l.order_id) FILTER (WHERE a.feedback_type = 4) AS complaint,
  count(DISTINCT a.order_id) AS any_feedback, count(DISTINCT a.order_id) / count(DISTINCT l.order_id) AS rate
FROM lines l LEFT JOIN about a ON a.order_id = l.order_id GROUP BY l.commodity_id
"""


LOOKALIKE_AUDIENCE_SQL = f"""
WITH tags AS ({PRESET_TAG_MEMBERS_SQL}),
seed AS (SELECT member_id FROM ({FUNNEL_MEMBERS_SQL}) WHERE stage = 'charge_coupon' AND member_id IN (SELECT id FROM shop_member)),
weights AS (
  SELECT tag_group, tag, (SELECT count(*) FROM shop_member) * count(*) FILTER (WHERE member_id IN (SELECT member_id FROM seed))
    - (SELECT count(*) FROM seed) * count(*) AS weight
  FROM tags GROUP BY tag_group, tag),
scores AS (SELECT member_id, sum(weight) AS score FROM tags JOIN weights USING (tag_group, tag) GROUP BY member_id)
SELECT m.id AS member_id, nullif(m.phone, 'null') AS phone, CAST(coalesce(s.score, 0) AS BIGINT) AS score,
  CAST(row_number() OVER (ORDER BY coalesce(s.score, 0) DESC, m.id) AS INTEGER) AS position
FROM shop_member m LEFT JOIN scores s ON s.member_id = m.id
WHERE m.id NOT IN (SELECT member_id FROM seed) AND (SELECT count(*) FROM seed) > 0
ORDER BY position LIMIT 1000
"""


LINKED_ACCOUNTS_SQL = r"""
WITH RECURSIVE contacts AS (
  SELECT id, 'p' || regexp_replace(regexp_replace(phone, '^\s*\+86', ''), '[^0-9]', '', 'g') AS contact
  FROM shop_member WHERE regexp_matches(regexp_replace(phone, '^\s*\+86', ''), '[0-9]')
  UNION ALL
  SELECT id, 'o' || mp_open_id FROM shop_member WHERE trim(mp_open_id) NOT IN ('', 'null')),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.id <> b.id),
reach AS (
  SELECT id AS member_id, id AS other FROM shop_member
  UNION
  SELECT r.member_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT member_id, min(other) AS person_id, count(*) AS accounts FROM reach GROUP BY member_id
"""


SEARCH_NEXT_TERMS_SQL = r"""
WITH fields AS (SELECT string_split(value, chr(9)) AS f FROM search_log),
searches AS (
  SELECT DISTINCT f[2] AS user_id, CAST(f[1] AS TIME) AS t, f[3] AS term FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
steps AS (
  SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS next_t
  FROM (SELECT DISTINCT user_id, t FROM searches)),
pairs AS (
  SELECT a.term, b.term AS next_term, count(DISTINCT a.user_id) AS users
  FROM searches a JOIN steps s ON s.user_id = a.user_id AND s.t = a.t
  JOIN searches b ON b.user_id = s.user_id AND b.t = s.next_t
  WHERE a.term <> b.term AND date_diff('second', s.t, s.next_t) <= 1800
  GROUP BY a.term, b.term)
SELECT term, CAST(position AS INTEGER) AS position, next_term, users
FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY users DESC, next_term) AS position FROM pairs)
WHERE position <= 3
"""


ENGAGEMENT_SHARES_SQL = f"""
WITH heat AS (UNPIVOT ({MEMBER_HEAT_SQL}) ON reg, order_once, coupon, order_again, complete INTO NAME engagement VALUE members)
SELECT engagement, members, 100.0 * members / nullif((SELECT sum(members) FROM heat), 0) AS percent FROM heat
"""


def _chart(chart: str, query: str, category: str, *series: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{chart}' AS chart, '{s}' AS series, CAST({category} AS VARCHAR) AS category, CAST({s} AS DOUBLE) AS value FROM ({query})"
        for s in series
    )


DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join([
    _chart("stats", GROWTH_SERIES_SQL, "day", "reg_count", "member_count", "order_count", "gmv"),
    *(_chart(chart, f"SELECT * FROM ({DEMOGRAPHIC_SHARES_SQL}) WHERE dimension = '{dimension}'", "value", "count")
      for chart, dimension in (("user-gender", "sex"), ("user-channel", "channel"), ("user-reg-channel", "subscription"))),
    _chart("user-hot", ENGAGEMENT_SHARES_SQL, "engagement", "members"),
    _chart("user-reg-count", WEEK_ON_WEEK_REGISTRATIONS_SQL, "days_ago", "current_count", "previous_count"),
    _chart("user-order-count", WEEK_ON_WEEK_ORDERS_SQL, "days_ago", "current_count", "previous_count"),
    _chart("new-user-coupon", FREE_COUPON_EXPIRY_SQL, "days_left", "free_count"),
    _chart("user-coupon-invalid", COUPON_EXPIRY_SQL, "days_left", "coupon_count"),
    _chart("funnel", FUNNEL_RATES_SQL, "stage", "percent"),
])


def reference_sql() -> dict[str, str]:
    """Every reference query by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
    }
