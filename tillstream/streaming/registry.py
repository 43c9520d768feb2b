"""Registry of streaming jobs by name."""

from tillstream.streaming.ingest import FeedQuality, OrderIngest, RawArchive
from tillstream.streaming.job import StreamJob
from tillstream.streaming.live import LiveVolumes
from tillstream.streaming.publishing import CheckoutFeeder, CheckoutPublisher
from tillstream.streaming.requests import RequestReplies
from tillstream.streaming.sellers import ResumedSellerTotals, SellerTotals
from tillstream.streaming.service import OrderService
from tillstream.streaming.sessions import ConsumerSessions
from tillstream.streaming.totals import DailyChangelog, DailyTotals, RegionHourTotals
from tillstream.streaming.volumes import (
    BestSellers,
    FinalVolumes,
    Leaderboard,
    OnTimeVolumes,
    ProductVolumes,
    SurgeAlerts,
)

STREAMS: dict[str, type[StreamJob]] = {
    "service": OrderService,
    "archive": RawArchive,
    "orders": OrderIngest,
    "feed_quality": FeedQuality,
    "daily_totals": DailyTotals,
    "daily_changelog": DailyChangelog,
    "region_hour_totals": RegionHourTotals,
    "seller_totals": SellerTotals,
    "resumed_seller_totals": ResumedSellerTotals,
    "product_volumes": ProductVolumes,
    "on_time_volumes": OnTimeVolumes,
    "final_volumes": FinalVolumes,
    "live_volumes": LiveVolumes,
    "leaderboard": Leaderboard,
    "surge_alerts": SurgeAlerts,
    "best_sellers": BestSellers,
    "sessions": ConsumerSessions,
    "replies": RequestReplies,
    "publisher": CheckoutPublisher,
    "feeder": CheckoutFeeder,
}
