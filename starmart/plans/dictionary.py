"""The data dictionary: what each warehouse column means and where it comes from.

The entries are stored in the Parquet files themselves, as metadata of the
columns, and read back from there. Partition columns are folder names, not part
of the files, so their entries go with the first column that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import model

# Per table and column: meaning, raw table, raw column.
_ARRIVALS = {
    "year": ("Four-digit year of the monthly file", "i94yr"),
    "month": ("Month of the monthly file, as a number", "i94mon"),
    "ctry_of_res_code": ("Code of the country of residence", "i94res"),
    "port_code": ("Code of the port of entry", "i94port"),
    "mode_code": ("Code of the mode of transport", "i94mode"),
    "dest_state_code": ("Code of the destination state", "i94addr"),
    "age": ("Age of the traveller in years", "i94bir"),
    "visa_code": ("Code of the visit purpose, one of three categories", "i94visa"),
    "dob": ("Four-digit year of birth", "biryear"),
    "gender": ("Sex of the traveller", "gender"),
    "airline": ("Airline used to arrive", "airline"),
    "visa_type": ("Class of admission that allows the temporary stay", "visatype"),
    "arrvl_dt": ("Date of arrival", "arrdate"),
    "depart_dt": ("Date of departure", "depdate"),
}
_DATES = {
    "arrvl_dt": "Date of arrival",
    "year": "Year of the date",
    "month": "Month of the date",
    "week_of_year": "Week of the year",
    "day_of_year": "Day of the year",
    "day_of_month": "Day of the month",
    "day_of_week": "Day of the week",
    "quarter": "Quarter of the year",
}
_DEMOGRAPHICS = {
    "state_code": ("Two-letter state code", "state_code"),
    "medn_age": ("Median age", "median_age"),
    "male_pop": ("Male population", "male_population"),
    "female_pop": ("Female population", "female_population"),
    "total_pop": ("Total population", "total_population"),
    "vet_cnt": ("Number of veterans", "number_of_veterans"),
    "foreign_born": ("Number of residents born abroad", "foreign_born"),
    "avg_hsehld_size": ("Average household size", "average_household_size"),
}
_LOOKUPS = {
    "country_code": "Numeric code of a country of residence",
    "country_name": "Country of residence",
    "port_code": "Code of a port of entry",
    "port_name": "Port of entry",
    "mode_code": "Code of a mode of transport",
    "mode_name": "Mode of transport",
    "state_code": "Two-letter code of a destination state",
    "state_name": "State name",
    "visa_code": "Code of a visit purpose, one of three categories",
    "visa_name": "Purpose of the visit",
}


def _entries(table: str) -> dict[str, dict[str, str]]:
    if table == "fact_immigration":
        rows = {c: (meaning, "arrivals", source) for c, (meaning, source) in _ARRIVALS.items()}
    elif table == "dim_date":
        rows = {c: (meaning, "arrivals", "arrdate") for c, meaning in _DATES.items()}
    elif table == "dim_demographics":
        rows = {c: (meaning, "city_demographics", source) for c, (meaning, source) in _DEMOGRAPHICS.items()}
    else:
        rows = {c: (_LOOKUPS[c], model.SPECS[table].source, c) for c in model.SPECS[table].columns}
    return {c: dict(zip(("meaning", "source_table", "source_column"), row)) for c, row in rows.items()}


def documented(df: DataFrame, table: str) -> DataFrame:
    """The rows of a warehouse table with its dictionary entries attached to the columns."""
    entries, folders = _entries(table), model.SPECS[table].partition_by
    first = next(c for c in df.columns if c not in folders)
    entries[first]["folders"] = {c: entries[c] for c in folders}
    return df.select(*[F.col(c).alias(c, metadata=entries.get(c, {})) for c in df.columns])


def data_dictionary(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The dictionary entries found in stored tables, given the folder of each, in defined column order.

    A column that was stored without an entry has a null meaning and source.
    """
    rows = []
    for table, folder in folders.items():
        fields = {f.name: f for f in spark.read.parquet(folder).schema}
        entries = {name: f.metadata for name, f in fields.items()}
        for f in fields.values():
            entries |= f.metadata.get("folders", {})
        for position, name in enumerate(model.SPECS[table].columns, 1):
            found = entries[name]
            rows.append((table, position, name, fields[name].dataType.simpleString(), found.get("meaning"),
                         found.get("source_table"), found.get("source_column")))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, "
                                       "meaning string, source_table string, source_column string")
