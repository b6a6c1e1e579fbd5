-- Per horizon: final order amount, orders, buyers, refunds and refunding users (DuckDB).
with d as (select max(dt) as day from catalog_lines),
o1 as (
    with d as (select max(dt) as day from catalog_lines),
    lines as (
        with d as (select max(dt) as day from catalog_lines),
        env as (
          select distinct tbl, type, ts, data from db_changes
          where tbl in ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
            and type in ('bootstrap-insert', 'insert')
        ),
        j as (
          select tbl, ts, data, json_extract_string(data, '$.id') as id,
                 row_number() over (partition by tbl, json_extract_string(data, '$.id') order by ts, data) as rn
          from env
        ),
        lines as (select ts, data from j where tbl = 'order_detail' and rn = 1),
        heads as (
          select json_extract_string(data, '$.id') as order_id, json_extract_string(data, '$.user_id') as user_id,
                 json_extract_string(data, '$.province_id') as province_id
          from j where tbl = 'order_info' and rn = 1
        ),
        acts as (
          select json_extract_string(data, '$.order_detail_id') as line_id,
                 arg_min(json_extract_string(data, '$.activity_id'), id) as activity_id,
                 arg_min(json_extract_string(data, '$.activity_rule_id'), id) as activity_rule_id
          from j where tbl = 'order_detail_activity' group by 1
        ),
        cps as (
          select json_extract_string(data, '$.order_detail_id') as line_id,
                 arg_min(json_extract_string(data, '$.coupon_id'), id) as coupon_id
          from j where tbl = 'order_detail_coupon' group by 1
        ),
        dic as (
          select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
          from catalog_lines, d
          where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
          group by 1
        )
        select json_extract_string(l.data, '$.id') as id,
               json_extract_string(l.data, '$.order_id') as order_id,
               h.user_id, json_extract_string(l.data, '$.sku_id') as sku_id, h.province_id,
               a.activity_id, a.activity_rule_id, c.coupon_id,
               strftime(try_cast(json_extract_string(l.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
               json_extract_string(l.data, '$.create_time') as create_time,
               json_extract_string(l.data, '$.source_id') as source_id,
               json_extract_string(l.data, '$.source_type') as source_type_code,
               dic.name as source_type_name,
               try_cast(json_extract_string(l.data, '$.sku_num') as bigint) as sku_num,
               cast(try_cast(json_extract_string(l.data, '$.sku_num') as decimal(20,0))
                    * try_cast(json_extract_string(l.data, '$.order_price') as decimal(16,2)) as decimal(16,2)) as split_original_amount,
               try_cast(json_extract_string(l.data, '$.split_activity_amount') as decimal(16,2)) as split_activity_amount,
               try_cast(json_extract_string(l.data, '$.split_coupon_amount') as decimal(16,2)) as split_coupon_amount,
               try_cast(json_extract_string(l.data, '$.split_total_amount') as decimal(16,2)) as split_total_amount
        from lines l
        left join heads h on h.order_id = json_extract_string(l.data, '$.order_id')
        left join acts a on a.line_id = json_extract_string(l.data, '$.id')
        left join cps c on c.line_id = json_extract_string(l.data, '$.id')
        left join dic on dic.code = json_extract_string(l.data, '$.source_type')
    )
    select user_id, date_id as dt, count(distinct order_id) as order_count_1d, sum(sku_num) as order_num_1d,
           cast(sum(split_original_amount) as decimal(16,2)) as order_original_amount_1d,
           cast(sum(coalesce(split_activity_amount, 0)) as decimal(16,2)) as activity_reduce_amount_1d,
           cast(sum(coalesce(split_coupon_amount, 0)) as decimal(16,2)) as coupon_reduce_amount_1d,
           cast(sum(split_total_amount) as decimal(16,2)) as order_total_amount_1d
    from lines, d where date_id <= d.day group by user_id, date_id
),
req as (
    with d as (select max(dt) as day from catalog_lines),
    re as (select distinct type, ts, data from db_changes where tbl = 'order_refund_info' and type in ('bootstrap-insert', 'insert')),
    r as (
      select *, json_extract_string(data, '$.id') as id,
             strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as ts_day,
             row_number() over (partition by json_extract_string(data, '$.id') order by ts, data) as rn
      from re
    ),
    oe as (select distinct type, ts, data, old from db_changes where tbl = 'order_info'),
    boot as (
      select json_extract_string(data, '$.id') as order_id,
             arg_min(json_extract_string(data, '$.province_id'), (ts, data)) as province_id
      from oe where type = 'bootstrap-insert' group by 1
    ),
    moves as (
      select json_extract_string(data, '$.id') as order_id,
             strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as day,
             arg_min(json_extract_string(data, '$.province_id'), (ts, data)) as province_id
      from oe
      where type = 'update' and coalesce(map_contains(old, 'order_status'), false)
        and json_extract_string(data, '$.order_status') = '1005'
      group by 1, 2
    ),
    dic as (
      select nullif(string_split(line, chr(9))[4], '') as parent, nullif(string_split(line, chr(9))[2], '') as code,
             min(nullif(string_split(line, chr(9))[3], '')) as name
      from catalog_lines, d where tbl = 'base_dic' and dt = d.day group by 1, 2
    )
    select r.id, json_extract_string(r.data, '$.user_id') as user_id, json_extract_string(r.data, '$.order_id') as order_id,
           json_extract_string(r.data, '$.sku_id') as sku_id,
           case when r.type = 'bootstrap-insert' then boot.province_id else moves.province_id end as province_id,
           strftime(try_cast(json_extract_string(r.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
           json_extract_string(r.data, '$.create_time') as create_time,
           json_extract_string(r.data, '$.refund_type') as refund_type_code, t.name as refund_type_name,
           json_extract_string(r.data, '$.refund_reason_type') as refund_reason_type_code, rs.name as refund_reason_type_name,
           json_extract_string(r.data, '$.refund_reason_txt') as refund_reason_txt,
           try_cast(json_extract_string(r.data, '$.refund_num') as bigint) as refund_num,
           try_cast(json_extract_string(r.data, '$.refund_amount') as decimal(16,2)) as refund_amount
    from r
    left join boot on boot.order_id = json_extract_string(r.data, '$.order_id')
    left join moves on moves.order_id = json_extract_string(r.data, '$.order_id') and moves.day = r.ts_day
    left join dic t on t.parent = '15' and t.code = json_extract_string(r.data, '$.refund_type')
    left join dic rs on rs.parent = '13' and rs.code = json_extract_string(r.data, '$.refund_reason_type')
    where r.rn = 1
),
r1 as (
  select user_id, date_id as dt, count(*) as order_refund_count_1d from req, d where date_id <= d.day group by all
),
ow as (
  select user_id,
         sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_total_amount_1d else 0 end) as amt7,
         sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_count_1d else 0 end) as cnt7,
         sum(order_total_amount_1d) as amt30, sum(order_count_1d) as cnt30
  from o1, d where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d') group by user_id
),
rw as (
  select user_id,
         sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_refund_count_1d else 0 end) as cnt7,
         sum(order_refund_count_1d) as cnt30
  from r1, d where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d') group by user_id
),
os as (
  select 1 as n, cast(sum(order_total_amount_1d) as decimal(16,2)) as amt, cast(sum(order_count_1d) as bigint) as cnt, count(*) filter (where order_count_1d > 0) as users
  from o1, d where o1.dt = d.day
  union all
  select 7, cast(sum(amt7) as decimal(16,2)), cast(sum(cnt7) as bigint), count(*) filter (where cnt7 > 0) from ow having count(*) > 0
  union all
  select 30, cast(sum(amt30) as decimal(16,2)), cast(sum(cnt30) as bigint), count(*) filter (where cnt30 > 0) from ow having count(*) > 0
),
rs as (
  select 1 as n, cast(sum(order_refund_count_1d) as bigint) as cnt, count(*) as users from r1, d where r1.dt = d.day
  union all
  select 7, cast(sum(cnt7) as bigint), count(*) filter (where cnt7 > 0) from rw having count(*) > 0
  union all
  select 30, cast(sum(cnt30) as bigint), count(*) filter (where cnt30 > 0) from rw having count(*) > 0
)
select (select day from d) as dt, os.n as recent_days, os.amt as order_total_amount, os.cnt as order_count,
       os.users as order_user_count, rs.cnt as order_refund_count, rs.users as order_refund_user_count
from os join rs on rs.n = os.n
