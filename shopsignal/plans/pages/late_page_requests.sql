select
    seq,
    ip,
    url,
    ts,
    to_timestamp(watermark) as watermark_ts,
    to_timestamp(floor(epoch(ts) / 5) * 5 + 600) as last_window_end
from $stamped_page_requests
where epoch(last_window_end) + 60 <= watermark
