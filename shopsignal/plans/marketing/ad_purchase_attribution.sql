select
    buy.seq as buy_seq,
    buy.user_id,
    buy.item_id,
    buy.ts as buy_ts,
    click.seq as click_seq,
    click.ad_id,
    click.ts as click_ts
from behavior_log as buy
left join $capped_ad_clicks as click
    on click.user_id = buy.user_id and epoch_us(buy.ts) - epoch_us(click.ts) between 0 and 3600e6
where buy.behavior = 'buy' and buy.user_id is not null and buy.ts is not null
qualify row_number() over (partition by buy.seq order by click.ts desc, click.seq desc) = 1
