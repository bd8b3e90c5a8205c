"""Column expressions for the catalogue's nested fields."""

from shopframe.functions.columns import (
    cast_float,
    empty_to_null,
    first_map_key,
    first_map_value,
    first_nested,
    impute_constant,
    map_lookup,
    month_of_epoch,
    date_of_epoch,
    size_or_null,
    tokenize,
)
