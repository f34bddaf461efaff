select seq, user_id, item_id, ts as cart_ts, ts + interval 15 minutes as deadline_ts
from behavior_log as cart
where behavior = 'cart' and user_id is not null and item_id is not null and ts is not null
    and not exists (
        select 1
        from behavior_log as buy
        where buy.behavior = 'buy' and buy.user_id = cart.user_id and buy.item_id = cart.item_id
            and (buy.ts > cart.ts or (buy.ts = cart.ts and buy.seq > cart.seq))
            and epoch_us(buy.ts) - epoch_us(cart.ts) < 900e6
    )
