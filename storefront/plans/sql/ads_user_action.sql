-- Per horizon: purchase funnel of five independent counts (DuckDB).
with d as (select max(dt) as day from catalog_lines),
v1 as (
    with pv as (
        with d as (select max(dt) as day from catalog_lines),
        prov as (
          select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
          from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
        ),
        rec as (select distinct * from app_log where page is not null and ts is not null),
        v as (
          select common.mid as mid_id, common.ba as brand, common.md as model, common.os as operate_system,
                 common.vc as version_code, common.ch as channel, common.is_new as is_new, common.uid as user_id,
                 common.ar as ar, page.page_id as page_id, page.last_page_id as last_page_id, page.item as page_item,
                 page.item_type as page_item_type, page.source_type as source_type,
                 make_timestamp(ts * 1000) + interval 8 hour as lt, ts,
                 try_cast(page.during_time as bigint) as during_time
          from rec
        ),
        s as (
          select *, strftime(lt, '%Y-%m-%d') as date_id, strftime(lt, '%Y-%m-%d %H:%M:%S') as view_time,
                 max(case when last_page_id is null then ts end) over (
                   partition by mid_id, strftime(lt, '%Y-%m-%d') order by ts, page_id
                   range between unbounded preceding and current row) as open_ts
          from v
        )
        select mid_id, brand, model, operate_system, version_code, channel, is_new, user_id,
               prov.province_id, page_id, last_page_id, page_item, page_item_type, source_type, date_id,
               view_time, ts, mid_id || '-' || cast(open_ts as varchar) as session_id, during_time
        from s left join prov on prov.area_code = s.ar
    )
    select mid_id, brand, model, operate_system, page_id, date_id as dt, sum(during_time) as during_time_1d,
           count(*) as view_count_1d
    from pv group by mid_id, brand, model, operate_system, page_id, date_id
),
vn as (
    with d as (select max(dt) as day from catalog_lines),
    daily as (
        with pv as (
            with d as (select max(dt) as day from catalog_lines),
            prov as (
              select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
              from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
            ),
            rec as (select distinct * from app_log where page is not null and ts is not null),
            v as (
              select common.mid as mid_id, common.ba as brand, common.md as model, common.os as operate_system,
                     common.vc as version_code, common.ch as channel, common.is_new as is_new, common.uid as user_id,
                     common.ar as ar, page.page_id as page_id, page.last_page_id as last_page_id, page.item as page_item,
                     page.item_type as page_item_type, page.source_type as source_type,
                     make_timestamp(ts * 1000) + interval 8 hour as lt, ts,
                     try_cast(page.during_time as bigint) as during_time
              from rec
            ),
            s as (
              select *, strftime(lt, '%Y-%m-%d') as date_id, strftime(lt, '%Y-%m-%d %H:%M:%S') as view_time,
                     max(case when last_page_id is null then ts end) over (
                       partition by mid_id, strftime(lt, '%Y-%m-%d') order by ts, page_id
                       range between unbounded preceding and current row) as open_ts
              from v
            )
            select mid_id, brand, model, operate_system, version_code, channel, is_new, user_id,
                   prov.province_id, page_id, last_page_id, page_item, page_item_type, source_type, date_id,
                   view_time, ts, mid_id || '-' || cast(open_ts as varchar) as session_id, during_time
            from s left join prov on prov.area_code = s.ar
        )
        select mid_id, brand, model, operate_system, page_id, date_id as dt, sum(during_time) as during_time_1d,
               count(*) as view_count_1d
        from pv group by mid_id, brand, model, operate_system, page_id, date_id
    )
    select mid_id, brand, model, operate_system, page_id,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then during_time_1d else 0 end) as bigint) as during_time_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then view_count_1d else 0 end) as bigint) as view_count_7d,
           cast(sum(during_time_1d) as bigint) as during_time_30d, cast(sum(view_count_1d) as bigint) as view_count_30d,
           any_value(d.day) as dt
    from daily, d where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
    group by mid_id, brand, model, operate_system, page_id
),
c1 as (
    with d as (select max(dt) as day from catalog_lines),
    adds as (
        with d as (select max(dt) as day from catalog_lines),
        e as (select distinct type, ts, data, old from db_changes where tbl = 'cart_info' and ts is not null),
        x as (
          select type, data,
                 strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as change_time,
                 strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as change_day,
                 try_cast(json_extract_string(data, '$.sku_num') as bigint) as new_num,
                 try_cast(old['sku_num'] as bigint) as old_num,
                 coalesce(map_contains(old, 'sku_num'), false) as num_changed
          from e
        ),
        y as (
          select data,
                 case when type = 'bootstrap-insert' then json_extract_string(data, '$.create_time') else change_time end as t,
                 case when type in ('bootstrap-insert', 'insert') then new_num
                      when type = 'update' and num_changed and new_num - old_num > 0 then new_num - old_num end as num
          from x, d where change_day <= d.day
        ),
        dic as (
          select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
          from catalog_lines, d
          where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
          group by 1
        )
        select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.user_id') as user_id,
               json_extract_string(data, '$.sku_id') as sku_id, strftime(try_cast(t as timestamp), '%Y-%m-%d') as date_id,
               t as create_time, json_extract_string(data, '$.source_id') as source_id,
               json_extract_string(data, '$.source_type') as source_type_code, dic.name as source_type_name, num as sku_num
        from y left join dic on dic.code = json_extract_string(data, '$.source_type')
        where num is not null
    )
    select user_id, date_id as dt, count(*) as cart_add_count_1d, sum(sku_num) as cart_add_num_1d
    from adds, d where date_id <= d.day group by user_id, date_id
),
cn as (
    with d as (select max(dt) as day from catalog_lines),
    daily as (
        with d as (select max(dt) as day from catalog_lines),
        adds as (
            with d as (select max(dt) as day from catalog_lines),
            e as (select distinct type, ts, data, old from db_changes where tbl = 'cart_info' and ts is not null),
            x as (
              select type, data,
                     strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as change_time,
                     strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as change_day,
                     try_cast(json_extract_string(data, '$.sku_num') as bigint) as new_num,
                     try_cast(old['sku_num'] as bigint) as old_num,
                     coalesce(map_contains(old, 'sku_num'), false) as num_changed
              from e
            ),
            y as (
              select data,
                     case when type = 'bootstrap-insert' then json_extract_string(data, '$.create_time') else change_time end as t,
                     case when type in ('bootstrap-insert', 'insert') then new_num
                          when type = 'update' and num_changed and new_num - old_num > 0 then new_num - old_num end as num
              from x, d where change_day <= d.day
            ),
            dic as (
              select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
              from catalog_lines, d
              where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
              group by 1
            )
            select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.user_id') as user_id,
                   json_extract_string(data, '$.sku_id') as sku_id, strftime(try_cast(t as timestamp), '%Y-%m-%d') as date_id,
                   t as create_time, json_extract_string(data, '$.source_id') as source_id,
                   json_extract_string(data, '$.source_type') as source_type_code, dic.name as source_type_name, num as sku_num
            from y left join dic on dic.code = json_extract_string(data, '$.source_type')
            where num is not null
        )
        select user_id, date_id as dt, count(*) as cart_add_count_1d, sum(sku_num) as cart_add_num_1d
        from adds, d where date_id <= d.day group by user_id, date_id
    )
    select user_id,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then cart_add_count_1d else 0 end) as bigint) as cart_add_count_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then cart_add_num_1d else 0 end) as bigint) as cart_add_num_7d,
           cast(sum(cart_add_count_1d) as bigint) as cart_add_count_30d,
           cast(sum(cart_add_num_1d) as bigint) as cart_add_num_30d,
           any_value(d.day) as dt
    from daily, d where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
    group by user_id
),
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
onn as (
    with d as (select max(dt) as day from catalog_lines),
    daily as (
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
    )
    select user_id,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_count_1d else 0 end) as bigint) as order_count_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_num_1d else 0 end) as bigint) as order_num_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_original_amount_1d else 0 end) as decimal(16,2)) as order_original_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then activity_reduce_amount_1d else 0 end) as decimal(16,2)) as activity_reduce_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then coupon_reduce_amount_1d else 0 end) as decimal(16,2)) as coupon_reduce_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_total_amount_1d else 0 end) as decimal(16,2)) as order_total_amount_7d,
           cast(sum(order_count_1d) as bigint) as order_count_30d,
           cast(sum(order_num_1d) as bigint) as order_num_30d,
           cast(sum(order_original_amount_1d) as decimal(16,2)) as order_original_amount_30d,
           cast(sum(activity_reduce_amount_1d) as decimal(16,2)) as activity_reduce_amount_30d,
           cast(sum(coupon_reduce_amount_1d) as decimal(16,2)) as coupon_reduce_amount_30d,
           cast(sum(order_total_amount_1d) as decimal(16,2)) as order_total_amount_30d,
           any_value(d.day) as dt
    from daily, d where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
    group by user_id
),
p1 as (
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
pn as (
    with d as (select max(dt) as day from catalog_lines),
    daily as (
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
    )
    select user_id,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then payment_count_1d else 0 end) as bigint) as payment_count_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then payment_num_1d else 0 end) as bigint) as payment_num_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then payment_amount_1d else 0 end) as decimal(16,2)) as payment_amount_7d,
           cast(sum(payment_count_1d) as bigint) as payment_count_30d,
           cast(sum(payment_num_1d) as bigint) as payment_num_30d,
           cast(sum(payment_amount_1d) as decimal(16,2)) as payment_amount_30d,
           any_value(d.day) as dt
    from daily, d where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
    group by user_id
),
page as (
  select 1 as n, cast(sum(case when page_id = 'home' then 1 else 0 end) as bigint) as home_count,
         cast(sum(case when page_id = 'good_detail' then 1 else 0 end) as bigint) as good_detail_count
  from v1, d where v1.dt = d.day and page_id in ('home', 'good_detail')
  union all
  select n, count(*) filter (where page_id = 'home' and vc > 0), count(*) filter (where page_id = 'good_detail' and vc > 0)
  from (select 7 as n, page_id, view_count_7d as vc from vn where page_id in ('home', 'good_detail')
        union all select 30, page_id, view_count_30d from vn where page_id in ('home', 'good_detail')) group by n
),
cart as (
  select 1 as n, count(*) as cart_count from c1, d where c1.dt = d.day
  union all
  select n, count(*) filter (where c > 0) from (select 7 as n, cart_add_count_7d as c from cn union all select 30, cart_add_count_30d from cn) group by n
),
ord as (
  select 1 as n, count(*) as order_count from o1, d where o1.dt = d.day
  union all
  select n, count(*) filter (where c > 0) from (select 7 as n, order_count_7d as c from onn union all select 30, order_count_30d from onn) group by n
),
pay as (
  select 1 as n, count(*) as payment_count from p1, d where p1.dt = d.day
  union all
  select n, count(*) filter (where c > 0) from (select 7 as n, payment_count_7d as c from pn union all select 30, payment_count_30d from pn) group by n
)
select (select day from d) as dt, page.n as recent_days, home_count, good_detail_count, cart_count, order_count, payment_count
from page join cart on cart.n = page.n join ord on ord.n = page.n join pay on pay.n = page.n
