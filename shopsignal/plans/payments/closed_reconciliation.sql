with reconciled as (
    select *, coalesce(pay_ts + interval 5 seconds, receipt_ts + interval 3 seconds) + interval 15 minutes as closes
    from $reconcile_payments
), plausible as (
    from reconciled where closes <= now() + interval 1 day
)
select
    * exclude (closes),
    closes > now() + interval 1 day or status <> 'matched' and not coalesce(
        closes < (select max(pay_ts) from plausible) and closes < (select max(receipt_ts) from plausible), false
    ) as is_open
from reconciled
