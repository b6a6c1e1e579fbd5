-- Successful refund payouts with user, province and refunded quantity (DuckDB).
with d as (select max(dt) as day from catalog_lines),
pe as (select distinct type, ts, data, old from db_changes where tbl = 'refund_payment'),
ev as (
  select *, json_extract_string(data, '$.id') as id,
         strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as ev_day,
         row_number() over (partition by json_extract_string(data, '$.id') order by ts, data) as rn
  from pe
  where json_extract_string(data, '$.refund_status') = '1602'
    and (type = 'bootstrap-insert' or (type = 'update' and coalesce(map_contains(old, 'refund_status'), false)))
),
oe as (select distinct type, ts, data, old from db_changes where tbl = 'order_info'),
boot as (
  select json_extract_string(data, '$.id') as order_id, arg_min((json_extract_string(data, '$.user_id'), json_extract_string(data, '$.province_id')), (ts, data)) as v
  from oe where type = 'bootstrap-insert' group by 1
),
moves as (
  select json_extract_string(data, '$.id') as order_id, strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as day,
         arg_min((json_extract_string(data, '$.user_id'), json_extract_string(data, '$.province_id')), (ts, data)) as v
  from oe where type = 'update' and coalesce(map_contains(old, 'order_status'), false)
    and json_extract_string(data, '$.order_status') = '1006'
  group by 1, 2
),
re as (select distinct type, ts, data, old from db_changes where tbl = 'order_refund_info'),
req as (
  select json_extract_string(data, '$.order_id') as order_id, json_extract_string(data, '$.sku_id') as sku_id,
         arg_min(try_cast(json_extract_string(data, '$.refund_num') as bigint), (ts, json_extract_string(data, '$.id'))) as n
  from re where type in ('bootstrap-insert', 'insert') group by 1, 2
),
done as (
  select json_extract_string(data, '$.order_id') as order_id, json_extract_string(data, '$.sku_id') as sku_id,
         strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as day,
         arg_min(try_cast(json_extract_string(data, '$.refund_num') as bigint), (ts, json_extract_string(data, '$.id'))) as n
  from re where type = 'update' and coalesce(map_contains(old, 'refund_status'), false)
    and json_extract_string(data, '$.refund_status') = '0705'
  group by 1, 2, 3
),
dic as (
  select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
  from catalog_lines, d where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '11' group by 1
)
select ev.id,
       case when ev.type = 'bootstrap-insert' then boot.v[1] else moves.v[1] end as user_id,
       json_extract_string(ev.data, '$.order_id') as order_id, json_extract_string(ev.data, '$.sku_id') as sku_id,
       case when ev.type = 'bootstrap-insert' then boot.v[2] else moves.v[2] end as province_id,
       json_extract_string(ev.data, '$.payment_type') as payment_type_code, dic.name as payment_type_name,
       strftime(try_cast(json_extract_string(ev.data, '$.callback_time') as timestamp), '%Y-%m-%d') as date_id,
       json_extract_string(ev.data, '$.callback_time') as callback_time,
       case when ev.type = 'bootstrap-insert' then req.n else done.n end as refund_num,
       try_cast(json_extract_string(ev.data, '$.total_amount') as decimal(16,2)) as refund_amount
from ev
left join boot on boot.order_id = json_extract_string(ev.data, '$.order_id')
left join moves on moves.order_id = json_extract_string(ev.data, '$.order_id') and moves.day = ev.ev_day
left join req on req.order_id = json_extract_string(ev.data, '$.order_id') and req.sku_id = json_extract_string(ev.data, '$.sku_id')
left join done on done.order_id = json_extract_string(ev.data, '$.order_id') and done.sku_id = json_extract_string(ev.data, '$.sku_id') and done.day = ev.ev_day
left join dic on dic.code = json_extract_string(ev.data, '$.payment_type')
where ev.rn = 1
