"""Generic DataFrame -> DataFrame operators used by the warehouse model.

* ``shaping``   - typed tables declared as required fields + column expressions.
* ``lookups``   - left joins to code lists that never lose or multiply rows.
* ``profiling`` - row and null counts, duplicate keys, previews, schemas.
* ``latest``    - one current version per record id (partial max aggregate).
* ``codes``     - label catalog extraction, code classification, conformance.
* ``sampling``  - exact-size stratified random samples.
"""
