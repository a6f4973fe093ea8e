"""Column roles of flow-meter captures.

A capture row is one bidirectional flow: identifiers, a start time, numeric summary
statistics and a class label. Every numeric column that is not an identifier becomes a
model feature, in stored column order, so the feature list is derived from the schema
rather than hard-coded.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Identity columns of a flow; never used as features.
IDENTIFIER_COLUMNS = ("flow_id", "source_ip", "source_port", "destination_ip", "destination_port")
# Event time of a flow.
TIME_COLUMN = "flow_start"
# Raw class text written by the meter.
RAW_LABEL = "class_label"
# Derived columns: the normalised class name and the binary attack label.
ATTACK_TYPE = "attack_type"
LABEL = "label"

NON_FEATURE_COLUMNS = IDENTIFIER_COLUMNS + (TIME_COLUMN, RAW_LABEL, ATTACK_TYPE, LABEL)

# The two counters whose stored types differ between meter builds, with the type each
# must have before captures can be stacked.
HARMONIZED_TYPES = {"fwd_header_length": "bigint", "fwd_act_data_packets": "int"}

# Class names the meter writes when it is tidy (the benign class and the attack names).
TIDY_LABELS = (
    "BENIGN", "Syn", "UDP", "UDPLag", "LDAP", "MSSQL", "NetBIOS",
    "DNS", "NTP", "SNMP", "SSDP", "TFTP", "WebFlood", "Portmap",
)

# The meter's 52 fields in their canonical order, with the kind of value each holds.
# "id" and "time" columns are identifiers, "label" is the class text, "int" and "float"
# are numeric features.
FLOW_FIELDS = (
    ("flow_id", "string"), ("source_ip", "string"), ("source_port", "int"),
    ("destination_ip", "string"), ("destination_port", "int"), ("flow_start", "time"),
    ("protocol", "int"), ("flow_duration", "int"), ("total_fwd_packets", "int"),
    ("total_backward_packets", "int"), ("total_length_of_fwd_packets", "float"),
    ("total_length_of_bwd_packets", "float"), ("fwd_packet_length_max", "float"),
    ("fwd_packet_length_min", "float"), ("fwd_packet_length_mean", "float"),
    ("fwd_packet_length_std", "float"), ("bwd_packet_length_max", "float"),
    ("bwd_packet_length_min", "float"), ("bwd_packet_length_mean", "float"),
    ("bwd_packet_length_std", "float"), ("flow_bytes_s", "float"), ("flow_packets_s", "float"),
    ("flow_iat_mean", "float"), ("flow_iat_std", "float"), ("flow_iat_max", "float"),
    ("flow_iat_min", "float"), ("fwd_iat_total", "int"), ("bwd_iat_total", "int"),
    ("fwd_psh_flags", "int"), ("bwd_psh_flags", "int"), ("fwd_urg_flags", "int"),
    ("fwd_header_length", "int"), ("bwd_header_length", "int"), ("fwd_packets_s", "float"),
    ("bwd_packets_s", "float"), ("packet_length_mean", "float"), ("packet_length_std", "float"),
    ("fin_flag_count", "int"), ("syn_flag_count", "int"), ("rst_flag_count", "int"),
    ("ack_flag_count", "int"), ("urg_flag_count", "int"), ("down_up_ratio", "int"),
    ("average_packet_size", "float"), ("init_fwd_win_bytes", "int"), ("init_bwd_win_bytes", "int"),
    ("fwd_act_data_packets", "int"), ("fwd_seg_size_min", "int"), ("active_mean", "float"),
    ("idle_mean", "float"), ("inbound", "int"), ("class_label", "string"),
)

# Numeric types from narrowest to widest, as Spark widens them in a union.
NUMERIC_PRECEDENCE = ("tinyint", "smallint", "int", "bigint", "float", "double")

FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_float(data_type: T.DataType) -> bool:
    return isinstance(data_type, FLOAT_TYPES)


def wider_type(a: str, b: str) -> str:
    """The type a union of two numeric type names takes: a whole number beside a float needs a double."""
    if a == b:
        return a
    if a in NUMERIC_PRECEDENCE and b in NUMERIC_PRECEDENCE:
        wider = max(a, b, key=NUMERIC_PRECEDENCE.index)
        return "double" if wider == "float" else wider
    raise ValueError(f"no common type for {a} and {b}")


def feature_columns(schema: T.StructType, exclude: tuple[str, ...] = NON_FEATURE_COLUMNS) -> list[str]:
    """Numeric columns that are not identifiers, time or labels, in schema order."""
    skip = {c.lower() for c in exclude}
    return [f.name for f in schema.fields if f.name.lower() not in skip and is_numeric(f.dataType)]


def float_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if is_float(f.dataType)]


def resolve(schema: T.StructType, name: str) -> str | None:
    """The stored spelling of ``name``, matched case-insensitively, or None."""
    for f in schema.fields:
        if f.name.lower() == name.lower():
            return f.name
    return None
