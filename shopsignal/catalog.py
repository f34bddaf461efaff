"""Registry of the streaming jobs and batch reports that can be run by name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shopsignal.plans.accounts import alerts, crawlers, risk, scoring
from shopsignal.plans.ingestion import loading, merging, quality
from shopsignal.plans.marketing import ads, channels, click_streams
from shopsignal.plans.overview import alert_routing, scorecard
from shopsignal.plans.pages import (
    floods,
    heavy,
    landings,
    navigation,
    rankings,
    stragglers,
)
from shopsignal.plans.payments import (
    order_streams,
    orders,
    receipt_streams,
    reconciliation,
    unmatched_alerts,
)
from shopsignal.plans.shoppers import journeys, models, recommendations
from shopsignal.plans.traffic import estimates, forecast, hourly, reports
from shopsignal.plans.trending import items
from shopsignal.sources.feeds import (
    ACCESS,
    AD_CLICK,
    BEHAVIOR,
    FEEDS,
    LOGIN,
    ORDER,
    RECEIPT,
    Feed,
)


@dataclass(frozen=True)
class StreamingJob:
    """A ``run_*`` function and the inputs it takes after the ``Job`` argument.

    Attributes:
        inputs: input streams by name. Each source is a feed (raw lines) or a table name (rows).
        history: optional table to bootstrap from, passed before the streams.
    """

    run: Callable[..., DataFrame]
    inputs: Mapping[str, Feed | str]
    history: str | None = None

    @property
    def takes_lateness(self) -> bool:
        """Whether ``max_lateness`` applies. Ingestion is stateless, and some jobs have their own late-data policy."""
        return (
            not isinstance(self.run, partial)
            and self.run not in _JOBS_WITH_OWN_LATENESS
        )


_JOBS_WITH_OWN_LATENESS = (
    rankings.run_hot_pages,
    rankings.run_live_page_rankings,
    alerts.run_login_pattern_alerts,
    channels.run_closed_channel_counts,
    click_streams.run_closed_province_clicks,
    unmatched_alerts.run_unmatched_alerts,
)

STREAMING_JOBS = {
    **{
        f"ingest_{feed.name}": StreamingJob(
            partial(loading.run_ingest, feed=feed), {"input": feed}
        )
        for feed in FEEDS
    },
    "merge_behavior": StreamingJob(
        merging.run_merge_behavior, {"input": BEHAVIOR}, history="behavior_log"
    ),
    "hot_items": StreamingJob(items.run_hot_items, {"input": BEHAVIOR}),
    "closed_hot_items": StreamingJob(items.run_closed_hot_items, {"input": BEHAVIOR}),
    "hot_pages": StreamingJob(rankings.run_hot_pages, {"input": ACCESS}),
    "live_page_rankings": StreamingJob(
        rankings.run_live_page_rankings, {"input": "access_log"}
    ),
    "request_floods": StreamingJob(floods.run_request_floods, {"input": "access_log"}),
    "page_views": StreamingJob(hourly.run_page_views, {"input": BEHAVIOR}),
    "unique_visitors": StreamingJob(hourly.run_unique_visitors, {"input": BEHAVIOR}),
    "unique_visitors_bitmap": StreamingJob(
        hourly.run_unique_visitors_bitmap, {"input": BEHAVIOR}
    ),
    "running_visitors": StreamingJob(
        hourly.run_running_visitors, {"input": "behavior_log"}
    ),
    "hourly_counts": StreamingJob(
        hourly.run_hourly_counts, {"input": BEHAVIOR}, history="behavior_log"
    ),
    "channel_activity": StreamingJob(
        channels.run_channel_activity, {"input": "marketing_log"}
    ),
    "closed_channel_counts": StreamingJob(
        channels.run_closed_channel_counts, {"input": "marketing_log"}
    ),
    "dedup_marketing": StreamingJob(
        channels.run_dedup_marketing, {"input": "marketing_log"}
    ),
    "ad_clicks_by_province": StreamingJob(
        click_streams.run_ad_clicks_by_province, {"input": AD_CLICK}
    ),
    "closed_province_clicks": StreamingJob(
        click_streams.run_closed_province_clicks, {"input": AD_CLICK}
    ),
    "blacklist_warnings": StreamingJob(
        click_streams.run_blacklist_warnings, {"input": "ad_click_log"}
    ),
    "login_burst_alerts": StreamingJob(alerts.run_login_burst_alerts, {"input": LOGIN}),
    "login_pair_alerts": StreamingJob(alerts.run_login_pair_alerts, {"input": LOGIN}),
    "login_pattern_alerts": StreamingJob(
        alerts.run_login_pattern_alerts, {"input": LOGIN}
    ),
    "password_spraying": StreamingJob(
        alerts.run_password_spraying, {"input": "login_log"}
    ),
    "account_takeovers": StreamingJob(
        alerts.run_account_takeovers, {"input": "login_log"}
    ),
    "buys_after_alert": StreamingJob(
        alerts.run_buys_after_alert, {"logins": "login_log", "behavior": "behavior_log"}
    ),
    "order_timeouts": StreamingJob(order_streams.run_order_timeouts, {"input": ORDER}),
    "order_audit": StreamingJob(order_streams.run_order_audit, {"input": ORDER}),
    "closed_order_audit": StreamingJob(
        order_streams.run_closed_order_audit, {"input": ORDER}
    ),
    "order_status": StreamingJob(
        order_streams.run_order_status, {"input": ORDER}, history="order_log"
    ),
    "reconcile_payments": StreamingJob(
        receipt_streams.run_reconcile_payments, {"orders": ORDER, "receipts": RECEIPT}
    ),
    "closed_reconciliation": StreamingJob(
        receipt_streams.run_closed_reconciliation,
        {"orders": ORDER, "receipts": RECEIPT},
    ),
    "unmatched_alerts": StreamingJob(
        unmatched_alerts.run_unmatched_alerts, {"input": "raw_lines"}
    ),
    "silent_pay_channels": StreamingJob(
        receipt_streams.run_silent_pay_channels, {"input": "receipt_log"}
    ),
    "user_sessions": StreamingJob(
        journeys.run_user_sessions, {"input": "behavior_log"}
    ),
    "abandoned_carts": StreamingJob(
        journeys.run_abandoned_carts, {"input": "behavior_log"}
    ),
    "alert_routing": StreamingJob(
        alert_routing.run_alert_routing,
        {"logins": "login_log", "clicks": "ad_click_log", "orders": "order_log"},
    ),
}

REPORTS = (
    quality.feed_health_report,
    quality.feed_disorder_profile,
    items.item_view_counts,
    items.hot_items_report,
    items.hot_items_per_category,
    items.hot_items_by_visitors,
    items.rising_items,
    items.hot_item_streaks,
    stragglers.late_page_requests,
    stragglers.page_count_revisions,
    stragglers.hot_page_revisions,
    heavy.approx_heavy_pages,
    landings.landing_page_report,
    navigation.page_transitions,
    navigation.page_importance,
    navigation.page_click_depth,
    navigation.checkout_reach,
    reports.hourly_traffic_summary,
    reports.rolling_day_visitors,
    reports.traffic_spikes,
    reports.visitor_retention,
    estimates.bitmap_size_error,
    estimates.approx_visitor_rollup,
    estimates.approx_returning_visitors,
    forecast.traffic_forecast,
    ads.capped_ad_clicks,
    ads.ad_cap_what_if,
    ads.ad_billing,
    ads.top_ads_by_province,
    ads.ad_purchase_attribution,
    ads.approx_ad_audience_overlap,
    channels.channel_funnel,
    channels.install_attribution,
    risk.account_risk_profile,
    risk.login_rule_comparison,
    crawlers.crawler_accounts,
    risk.account_rings,
    risk.blacklist_proximity,
    scoring.abusive_account_scores,
    scoring.login_anomaly_scores,
    orders.order_audit_no_grace,
    orders.order_conversion_hourly,
    orders.payment_deadline_what_if,
    orders.open_order_backlog,
    orders.approx_pay_latency,
    reconciliation.matched_payments,
    reconciliation.reconcile_one_to_one,
    reconciliation.unmatched_payments,
    reconciliation.unmatched_receipts,
    reconciliation.duplicate_payments,
    reconciliation.order_settlement,
    reconciliation.pay_channel_health,
    journeys.purchase_funnel,
    journeys.items_bought_together,
    models.purchase_propensity,
    models.shopper_segments,
    recommendations.item_recommendations,
    recommendations.similar_items,
    scorecard.daily_scorecard,
)
