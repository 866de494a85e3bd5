"""Declared schemas of the typed tables the engine maintains.

A stored table that does not exist yet is read as an empty frame of its
schema, so the first load and every later load run the same merge plan.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def flat_schema(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (types as in ``_TYPES``)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


ITEM_TYPE_SCHEMA = flat_schema(
    "type_id bigint, name string, description string, group_id bigint, packaged_volume double, "
    "volume double, metalevel int, techlevel int, metagroup int, last_update timestamp_ntz"
)

CATALOG_SCHEMA = flat_schema(
    "type_id bigint, type_name string, group_id bigint, group_name string, category_id bigint, "
    "cat_name string, packaged_volume double, volume double, metalevel int, techlevel int, metagroup int"
)

GEOGRAPHY_SCHEMA = flat_schema(
    "system_id bigint, constellation_id bigint, region_id bigint, system_name string, "
    "system_position string, system_planets string, security_class string, security_status double, "
    "star_id bigint, stargates string, constellation_name string, constellation_position string, "
    "region_des string, region_name string"
)

LOCATION_SCHEMA = flat_schema(
    "location_id bigint, name string, pos_type string, acl boolean, owner_id bigint, system_id bigint, "
    "solar_system_id bigint, last_update timestamp_ntz"
)

LEDGER_SCHEMA = flat_schema(
    "transaction_id bigint, is_buy boolean, date timestamp_ntz, type_id bigint, location_id bigint, "
    "unit_price double, quantity bigint, client_id bigint, journal_ref_id bigint, is_personal boolean, "
    "owner_id bigint, last_update timestamp_ntz"
)

CONTRACT_SCHEMA = flat_schema(
    "contract_id bigint, region_id bigint, type string, issuer_id bigint, issuer_corporation_id bigint, "
    "start_location_id bigint, end_location_id bigint, price double, reward double, collateral double, "
    "buyout double, volume double, days_to_complete int, title string, for_corporation boolean, "
    "date_issued timestamp_ntz, date_expired timestamp_ntz, last_update timestamp_ntz"
)

CONTRACT_ITEM_SCHEMA = flat_schema(
    "contract_id bigint, record_id bigint, type_id bigint, item_id bigint, quantity bigint, "
    "is_included boolean, is_blueprint_copy boolean, material_efficiency double, time_efficiency double, "
    "runs double, last_update timestamp_ntz"
)

ORDER_SCHEMA = flat_schema(
    "order_id bigint, type_id bigint, location_id bigint, is_buy_order boolean, price double, "
    "volume_total bigint, volume_remain bigint, min_volume bigint, range string, duration int, "
    "issued timestamp_ntz, last_update timestamp_ntz"
)

LIFECYCLE_SCHEMA = flat_schema(
    "order_id bigint, type_id bigint, location_id bigint, is_buy_order boolean, price double, "
    "volume_total bigint, range string, duration int, issued timestamp_ntz, volume_remain bigint, "
    "create_date timestamp_ntz, update_date timestamp_ntz, n_polls bigint"
)

HISTORY_SCHEMA = flat_schema(
    "region_id bigint, type_id bigint, date date, average double, highest double, lowest double, "
    "order_count bigint, volume bigint, last_update timestamp_ntz"
)

RUN_LOG_SCHEMA = flat_schema("id bigint, time timestamp_ntz")
