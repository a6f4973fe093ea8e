"""Column expressions. All of them are built-in Spark SQL functions, so they stay inside
whole-stage code generation and need no Python worker."""

from flowsieve.functions.hashing import unit_hash
from flowsieve.functions.labels import attack_label, attack_type, one_vs_rest_label
from flowsieve.functions.numeric import any_infinite, any_nan, any_null, wrap_int32

__all__ = [
    "unit_hash", "attack_type", "attack_label", "one_vs_rest_label",
    "any_null", "any_nan", "any_infinite", "wrap_int32",
    
]
