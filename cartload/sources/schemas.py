"""Schemas of the input tables, and of the source tables whose rows they store as string maps."""

from __future__ import annotations

_CHANGE_FEED_SCHEMA = """
    change_id bigint, op string, source_db string, source_table string, source_snapshot string, ts_ms bigint,
    before_row map<string,string>, after_row map<string,string>"""

INPUT_SCHEMAS = {
    "app_log": "log_id bigint, device_key string, received_at timestamp, log_line string",
    "shop_changes": _CHANGE_FEED_SCHEMA,
    "freight_changes": _CHANGE_FEED_SCHEMA,
    "master_data": "id string, source_table string, is_deleted string, cells map<string,string>",
    "route_config": """
        config_id bigint, route_kind string, op string, ts_ms bigint, source_table string, sink_table string,
        sink_columns string, sink_family string, sink_row_key string""",
    "sku_info": """
        sku_id string, spu_id string, shop_id bigint, sku_name string, sku_desc string, price decimal(16,2),
        weight decimal(16,2), is_sale string, category3_id string, tm_id string, create_time timestamp""",
    "sku_sales": """
        sku_id string, product_id string, shop_id bigint, stat_time date, sales_amount decimal(16,2),
        sales_volume int, pay_buyer_num int, product_visitor_num int""",
    "product_daily": """
        product_id string, shop_id bigint, stat_time date,
        traffic array<struct<traffic_source:string, visitor_num:int, pay_conversion_rate:string>>,
        searches array<struct<search_word:string, visitor_num:int>>, price_strength_star string,
        coupon_after_price decimal(16,2), price_strength_warning string, product_strength_warning string""",
    "product_data": """
        product_id string, product_name string, category string, price decimal(16,2), visit_count int,
        conversion_rate double, sales_volume int, score int, content_engagement int, new_user_count int,
        service_rating double, data_date date""",
    "product_reviews": """
        review_id bigint, dataset string, user_id string, product_id string, category_path string,
        epoch_seconds bigint, title string, review_text string, rating int, tags array<string>""",
    "consult_events": "message_id bigint, payload string",
    "vehicle_messages": """
        message_id bigint, op string, source_snapshot string, ts_ms bigint, vehicleno string, vehiclecolor int,
        datatype int, datalen int, data_hex string,
        registration struct<platform_id:string, terminal_id:string, terminal_model:string>,
        fix struct<date_time:string, lon:double, lat:double, altitude:int, direction:int, vec1:int, vec2:int,
                   vec3:int, msg_id:int, encrypt_flag:int, alarm_flags:map<string,int>, state_flags:map<string,int>>""",
}

# SQL cast template for each field type. Unparseable values and times outside the years 1 to 9999 become null.
_CAST_TEMPLATES = {
    "text": "{cell}",
    "int": "try_cast({cell} AS int)",
    "bigint": "try_cast({cell} AS bigint)",
    "decimal": "try_cast({cell} AS decimal(16,2))",
    "fraction": "try_cast({cell} AS decimal(18,12))",
    "epoch_ms": (
        "timestamp_millis(CASE WHEN try_cast({cell} AS bigint) BETWEEN -62135596800000 AND 253402300799999"
        " THEN try_cast({cell} AS bigint) END)"
    ),
    "epoch_day": (
        "date_from_unix_date(CASE WHEN try_cast({cell} AS int) BETWEEN -719162 AND 2932896"
        " THEN try_cast({cell} AS int) END)"
    ),
    "utc_text": "CASE WHEN endswith({cell}, 'Z') THEN try_cast({cell} AS timestamp) END",
}

# Source table schemas in the form "name [type], ...". The type defaults to text, and every table also has `id`.
SHOP_TABLES = {
    "order_info": """
        user_id, province_id, consignee, trade_body, channel, order_status, original_total_amount decimal,
        activity_reduce_amount decimal, coupon_reduce_amount decimal, total_amount decimal,
        create_time epoch_ms, operate_time epoch_ms""",
    "order_detail": """
        order_id, sku_id, sku_name, sku_num bigint, order_price decimal, split_activity_amount decimal,
        split_coupon_amount decimal, split_total_amount decimal, create_time epoch_ms""",
    "order_detail_activity": "order_detail_id, activity_id, activity_rule_id",
    "order_detail_coupon": "order_detail_id, coupon_id",
    "order_status_log": "order_id, order_status, operate_time epoch_ms",
    "payment_info": "order_id, user_id, payment_type, total_amount decimal, payment_status, callback_time epoch_ms",
    "order_refund_info": """
        user_id, order_id, sku_id, refund_type, refund_num bigint, refund_amount decimal, refund_reason_type,
        refund_reason_txt, refund_status, create_time epoch_ms""",
    "refund_payment": "order_id, sku_id, payment_type, total_amount decimal, refund_status, callback_time epoch_ms",
    "comment_info": "user_id, sku_id, spu_id, order_id, appraise, comment_txt, create_time epoch_ms",
    "cart_info": "user_id, sku_id, sku_name, sku_num bigint, is_ordered, create_time epoch_ms, operate_time epoch_ms",
    "favor_info": "user_id, sku_id, create_time epoch_ms",
    "user_info": """
        login_name, name, phone_num, email, user_level, birthday epoch_day, gender, create_time epoch_ms,
        operate_time epoch_ms""",
    "user_info_sup_msg": "uid, height, unit_height, weight, unit_weight",
    "spu_info": "spu_name, category3_id, tm_id, price_force_star int, title_root, root_uv bigint",
    "sku_attr_value": "sku_id, attr_id, value_id, attr_name, value_name",
    "sku_sale_attr_value": "sku_id, sale_attr_id, sale_attr_value_id, sale_attr_name, sale_attr_value_name",
    "activity_info": "activity_name, activity_type, start_time epoch_ms, end_time epoch_ms",
    "activity_sku": "activity_id, sku_id",
    "activity_rule": """
        activity_id, activity_type, condition_amount decimal, condition_num bigint, benefit_amount decimal,
        benefit_discount decimal""",
    "coupon_info": """
        coupon_name, coupon_type, range_type, condition_amount decimal, condition_num bigint,
        benefit_amount decimal, benefit_discount decimal""",
    "coupon_use": "coupon_id, activity_id, user_id, order_id, coupon_status, get_time epoch_ms, used_time epoch_ms",
}

FREIGHT_TABLES = {
    "order_info": """
        order_no, status, collect_type, user_id, payment_type, cargo_num bigint, amount decimal, distance decimal,
        estimate_arrive_time epoch_ms, create_time utc_text, update_time utc_text,
        sender_name, sender_province_id, sender_city_id, sender_district_id, sender_complex_id,
        receiver_name, receiver_province_id, receiver_city_id, receiver_district_id, receiver_complex_id""",
    "order_cargo": """
        order_id, cargo_type, volume_length bigint, volume_width bigint, volume_height bigint, weight decimal,
        create_time utc_text""",
    "order_org_bound": """
        order_id, org_id, inbound_time epoch_ms, inbound_emp_id, sort_time epoch_ms, sorter_emp_id,
        outbound_time epoch_ms, outbound_emp_id""",
    "transport_task": """
        shift_id, line_id, start_org_id, start_org_name, end_org_id, end_org_name, order_num bigint,
        driver1_emp_id, driver1_name, driver2_emp_id, driver2_name, truck_id, truck_no,
        actual_start_time epoch_ms, actual_end_time epoch_ms, actual_distance decimal""",
    "truck_info": "team_id, truck_no, truck_model_id, is_enabled",
    "truck_driver": "emp_id, org_id, team_id, license_type, license_no",
    "line_base_shift": "line_id, start_time, driver1_emp_id, driver2_emp_id, truck_id",
    "express_courier": "emp_id, org_id, working_phone, express_type",
    "express_courier_complex": "courier_emp_id, complex_id",
    "user_info": """
        login_name, nick_name, passwd, real_name, phone_num, email, user_level, birthday epoch_day, gender,
        create_time utc_text""",
    "user_address": """
        user_id, phone, province_id, city_id, district_id, complex_id, address, is_default, create_time utc_text""",
}

MASTER_TABLES = {
    "base_dic": "dic_name, parent_code",
    "base_trademark": "tm_name",
    "base_category3": "name, category2_id",
    "base_category2": "name, category1_id",
    "base_category1": "name",
    "base_province": "name, region_id, area_code, iso_code, iso_3166_2",
    "base_region": "region_name",
    "promotion_pos": "pos_location, pos_type, promotion_type",
    "promotion_refer": "refer_name",
    "category_compare_dic": "category_name, search_category",
    "age_affinity": "band1 fraction, band2 fraction, band3 fraction, band4 fraction, band5 fraction, band6 fraction",
    "block_word": "",
    "suspect_word": "",
    "stop_word": "",
    "dictionary_word": "",
    "freight_dic": "name",
    "base_region_info": "parent_id, name, short_name, dict_code",
    "base_organ": "org_name, org_level, region_id, org_parent_id",
    "base_complex": "complex_name, province_id, city_id, district_id, district_name",
    "line_base_info": """
        name, transport_line_type_id, start_org_id, end_org_id, distance decimal, cost decimal, estimated_time int""",
    "truck_team": "name, org_id",
    "truck_model": "model_name, model_type, brand, load_weight decimal",
}


def parse_field_types(schema: str) -> dict[str, str]:
    """Parse a source table schema into a mapping of field name to type."""
    entries = (entry.split() for entry in schema.split(",") if entry.strip())
    return {
        name: type_tokens[0] if type_tokens else "text"
        for name, *type_tokens in entries
    }


def build_cast_expressions(map_col: str, field_types: dict[str, str]) -> list[str]:
    """Build select expressions that cast the entries of `map_col` to one typed column per field."""
    return [
        _CAST_TEMPLATES[field_type].format(cell=f"{map_col}['{name}']") + f" AS {name}"
        for name, field_type in field_types.items()
    ]
