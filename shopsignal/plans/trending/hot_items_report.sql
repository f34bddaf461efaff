select
    window_end,
    '窗口结束时间：' || strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S.0') || chr(10)
        || string_agg(
            'NO' || place || '：' || chr(9) || '商品ID = ' || item_id || chr(9) || '热门度 = ' || views || chr(10),
            '' order by place
        )
        || chr(10) || repeat('=', 42) || repeat(chr(10), 2) as report
from $logged_item_rankings
group by window_end
