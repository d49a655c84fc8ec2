"""Reference SQL for form validation, over a view named ``form_entries``."""

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DOUBLE = ("CASE WHEN regexp_full_match(trim({c}, E' \\t\\n\\r\\f\\x0B'), "
           "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "AND isfinite(TRY_CAST(trim({c}, E' \\t\\n\\r\\f\\x0B') AS DOUBLE)) "
           "THEN TRY_CAST(trim({c}, E' \\t\\n\\r\\f\\x0B') AS DOUBLE) END")
_YES_NO = ("CASE lower(trim({c}, E' \\t\\n\\r\\f\\x0B')) WHEN 'y' THEN TRUE WHEN 'n' THEN FALSE END")

_TYPED = f"""
SELECT entry_id, item_id, quantity, unit_cost, distance_km, confirm,
       {_INT.format(c='item_id')} AS item_id_value,
       {_INT.format(c='quantity')} AS quantity_value,
       {_DOUBLE.format(c='unit_cost')} AS unit_cost_value,
       {_INT.format(c='distance_km')} AS distance_km_value,
       {_YES_NO.format(c='confirm')} AS confirm_value
FROM form_entries
"""

VALIDATE_FIELDS_SQL = f"""
SELECT entry_id, item_id_value, quantity_value, unit_cost_value, distance_km_value, confirm_value,
       concat_ws(',', CASE WHEN item_id_value IS NULL THEN 'item_id' END,
                      CASE WHEN quantity_value IS NULL THEN 'quantity' END,
                      CASE WHEN unit_cost_value IS NULL THEN 'unit_cost' END,
                      CASE WHEN distance_km_value IS NULL THEN 'distance_km' END,
                      CASE WHEN confirm_value IS NULL THEN 'confirm' END) AS errors
FROM ({_TYPED})
"""

VALIDATED_LOAD_SQL = f"""
SELECT entry_id, item_id_value AS item_id, quantity_value AS quantity, unit_cost_value AS unit_cost,
       distance_km_value AS distance_km, confirm_value AS confirmed
FROM ({VALIDATE_FIELDS_SQL}) WHERE errors = ''
"""
