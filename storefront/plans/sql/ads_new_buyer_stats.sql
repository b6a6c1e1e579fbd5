-- Users whose first order and first payment fall in the last 1, 7 or 30 days (DuckDB).
with d as (select max(dt) as day from catalog_lines),
o as (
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
p as (
    with d as (select max(dt) as day from catalog_lines),
    paid as (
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
        ),
        fact as (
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
               try_cast(json_extract_string(l.data, '$.split_total_amount') as decimal(16,2)) as split_total_amount, strftime(make_timestamp(l.ts * 1000000) + interval 8 hour, '%Y-%m-%d') as line_day
        from lines l
        left join heads h on h.order_id = json_extract_string(l.data, '$.order_id')
        left join acts a on a.line_id = json_extract_string(l.data, '$.id')
        left join cps c on c.line_id = json_extract_string(l.data, '$.id')
        left join dic on dic.code = json_extract_string(l.data, '$.source_type')
        ),
        dic11 as (
          select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
          from catalog_lines, d
          where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '11'
          group by 1
        ),
        pe as (select distinct type, ts, data, old from db_changes where tbl = 'payment_info'),
        ev as (
          select type = 'bootstrap-insert' as boot,
                 strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as ev_day,
                 json_extract_string(data, '$.order_id') as order_id, json_extract_string(data, '$.user_id') as user_id,
                 json_extract_string(data, '$.payment_type') as payment_type,
                 json_extract_string(data, '$.callback_time') as callback_time
          from pe
          where json_extract_string(data, '$.payment_status') = '1602'
            and (type = 'bootstrap-insert' or (type = 'update' and coalesce(map_contains(old, 'payment_status'), false)))
        )
        select f.id, f.order_id, ev.user_id, f.sku_id, f.province_id, f.activity_id, f.activity_rule_id, f.coupon_id,
               ev.payment_type as payment_type_code, dic11.name as payment_type_name,
               strftime(try_cast(ev.callback_time as timestamp), '%Y-%m-%d') as date_id, ev.callback_time,
               f.source_id, f.source_type_code, f.source_type_name, f.sku_num, f.split_original_amount,
               f.split_activity_amount, f.split_coupon_amount, f.split_total_amount as split_payment_amount
        from ev join fact f on f.order_id = ev.order_id
        left join dic11 on dic11.code = ev.payment_type, d
        where (ev.boot or (ev.ev_day <= d.day and f.line_day <= ev.ev_day
                           and f.line_day >= strftime(cast(ev.ev_day as date) - interval 1 day, '%Y-%m-%d')))
    )
    select user_id, date_id as dt, count(distinct order_id) as payment_count_1d, sum(sku_num) as payment_num_1d,
           cast(sum(split_payment_amount) as decimal(16,2)) as payment_amount_1d
    from paid, d where date_id <= d.day group by user_id, date_id
),
of as (select user_id, min(dt) as first from o, d where dt <= d.day group by 1),
pf as (select user_id, min(dt) as first from p, d where dt <= d.day group by 1),
h as (select n from (values (1), (7), (30)) t(n))
select (select day from d) as dt, n as recent_days,
       (select count(*) from of, d where first <= d.day and first >= strftime(cast(d.day as date) - (n - 1) * interval 1 day, '%Y-%m-%d')) as new_order_user_count,
       (select count(*) from pf, d where first <= d.day and first >= strftime(cast(d.day as date) - (n - 1) * interval 1 day, '%Y-%m-%d')) as new_payment_user_count
from h
