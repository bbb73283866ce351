"""Laws of audiences and plans, checked on the stored tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import tagbrew.plans
from tagbrew.operators.profile import profile_from_tables
from tagbrew.sources.tables import ShopTables
from tests.conftest import tables_dir



@pytest.fixture(scope="module")
def profiles(spark):
    return profile_from_tables(ShopTables(spark, tables_dir("odd"))).checkpoint()


def _ids(df):
    return {r.member_id for r in df.select("member_id").collect()}


def test_orphan_report_has_every_check_even_for_empty_tables(spark):
    from tagbrew.operators.insights import orphan_facts
    from tests.conftest import shop_frame

    member = shop_frame(spark, "shop_member", [(1, "5", 1, 1, "o", 1, None)])
    empty = {t: shop_frame(spark, t, []) for t in ("shop_order", "order_commodity", "coupon_member", "delivery", "behavior")}
    feedback = shop_frame(spark, "feedback", [(1, 1, 2), (2, 9, 3), (3, None, 1), (4, 9, 1)])
    rows = {(r.table_name, r.column_name): (r.rows, r.null_keys, r.unknown_keys) for r in orphan_facts(
        member, empty["shop_order"], empty["order_commodity"], empty["coupon_member"], empty["delivery"],
        feedback, empty["behavior"]).collect()}
    assert len(rows) == 6
    assert rows[("feedback", "member_id")] == (4, 1, 2)
    assert all(v == (0, 0, 0) for k, v in rows.items() if k[0] != "feedback")
