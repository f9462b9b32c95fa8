"""Physical plans of the main jobs: filters reach the scan, columns are pruned, no Python runs, shuffles stay few."""

import contextlib
import io
import re

import pytest

from tickerflow.plans import alert_jobs, daily_jobs, market_jobs, screen_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _main_plan(plan: str) -> str:
    return plan.split("===== Subqueries =====")[0]


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\s*\nInput.*\nArguments: (.*)$", plan, flags=re.M)


def test_screen_prunes_pushes_and_shuffles_twice(spark, sf_small):
    plan = _plan(screen_jobs.stable_stock_screen(spark, sf_small))
    main = _main_plan(plan)
    assert not any(node in plan for node in PYTHON_NODES)
    # The range start (latest bar date less 90 days) reaches the Parquet scan.
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(time,ScalarSubquery", main)
    # Only the four columns the screen needs are read.
    assert "ReadSchema: struct<time:date,close:double,ticker:string,fetched_on:date>" in main
    # One exchange deduplicates fetches (after a map-side partial aggregate), one clusters by ticker.
    shuffles = _exchanges(main)
    assert len(shuffles) == 2
    assert shuffles[0].startswith("hashpartitioning(ticker") and shuffles[1].startswith("hashpartitioning(ticker")
    assert main.index("partial_max_by") > main.index("Exchange (")  # plan lists parents first


def test_tick_bars_aggregate_before_each_shuffle(spark, sf_small):
    plan = _main_plan(_plan(screen_jobs.bars_from_ticks(spark, sf_small)))
    assert not any(node in plan for node in PYTHON_NODES)
    shuffles = _exchanges(plan)
    # Replays collapse by trade_id, then bars group by (ticker, day); both shuffles carry partial aggregates.
    assert len(shuffles) == 2
    assert "partial_min_by" in plan
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, flags=re.M)) == 4


def test_message_decoding_is_one_stage_without_python(spark, sf_small):
    plan = _plan(market_jobs.decode_messages(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert _exchanges(plan) == []


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_no_job_plans_pairs_or_row_python(spark, sf_tiny):
    from tickerflow.cli import available_jobs

    for name, job in available_jobs().items():
        plan = _plan(job(spark, sf_tiny))
        found = [node for node in FORBIDDEN if re.search(rf"^\(\d+\) {node}", plan, flags=re.M)]
        assert not found, (name, found)


def test_tick_screen_skips_old_trades_at_the_scan(spark, sf_small):
    main = _main_plan(_plan(screen_jobs.tick_stable_stock_screen(spark, sf_small)))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ts,ScalarSubquery", main)


def test_backfill_skips_bars_before_its_range_at_the_scan(spark, sf_small):
    from tickerflow.operators.backfill import screen_backfill
    from tickerflow.sources.tables import read_table

    main = _main_plan(_plan(screen_backfill(read_table(spark, sf_small, "daily_bars"))))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(time,ScalarSubquery", main)


@pytest.mark.parametrize("job", [
    market_jobs.latest_quotes, screen_jobs.tick_stable_stock_screen, screen_jobs.tick_uptrend_screen,
    daily_jobs.hourly_board_from_ticks, daily_jobs.tick_hourly_buy_alerts, alert_jobs.subscription_match,
])
def test_last_prices_send_no_single_trade_or_snapshot(spark, sf_small, job):
    shuffles = _exchanges(_plan(job(spark, sf_small)))
    assert shuffles and not any("trade_id" in s or "captured_at" in s for s in shuffles)


def test_fanout_moves_once_without_a_sort(spark, sf_small):
    from tickerflow.operators.board import hourly_buy_alerts
    from tickerflow.operators.subscribers import alert_fanout
    from tickerflow.functions.text import DEFAULT_WATCHLIST
    from tickerflow.sources.tables import read_table

    board, subscriptions, subscribers = (read_table(spark, sf_small, t) for t in ("board_rows", "subscriptions", "subscribers"))
    alerts = hourly_buy_alerts(board, DEFAULT_WATCHLIST)
    plan = _plan(alert_fanout(alerts, subscriptions, subscribers).distinct())  # the outbox collapses repeated rows
    assert "SortAggregate" not in plan
    moved = [s for s in _exchanges(plan) if "snapshot_ts" in s and "subscriber_id" in s]
    assert len(moved) == 1


def test_backfill_copies_bars_after_the_last_shuffle(spark, sf_small):
    from tickerflow.operators.backfill import screen_backfill
    from tickerflow.sources.tables import read_table

    main = _main_plan(_plan(screen_backfill(read_table(spark, sf_small, "daily_bars"))))
    assert "Generate" in main
    assert not any(re.search(r"\bD#", s) and "ticker" in s for s in _exchanges(main))


def test_correlation_is_spread_over_tasks():
    from tickerflow.operators.correlation import _blocks

    assert _blocks(0, 512, 8) == _blocks(1, 512, 8) == 1
    for n, parallelism in [(26, 8), (2_000, 64), (100_000, 1_000)]:
        blocks = _blocks(n, 512, parallelism)
        assert blocks * (blocks + 1) // 2 >= parallelism and n / blocks <= 512


def test_bursts_sum_up_whole_stretches(spark, sf_small):
    plan = _plan(market_jobs.trading_bursts(spark, sf_small))
    whole = [a for a in _exchanges(plan) if re.match(r"hashpartitioning\(ticker#\d+, _stretch#\d+", a)]
    assert len(whole) == 1 and "REPARTITION_BY_COL" in whole[0]
    # No sums of single tasks are shuffled.
    shuffled = re.findall(r"^\(\d+\) Exchange\s*\nInput.*\[(.*)\]$", plan, flags=re.M)
    assert not any("valueWithMinOrdering" in columns for columns in shuffled)
