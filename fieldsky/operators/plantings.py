"""Growing degree days and water requirements over each planting's season.

Plantings with the same station, crop and date share the same weather, so each distinct season is computed
once and joined back to its plantings. The season length is the crop's ``season_days``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.clock import month_index
from fieldsky.functions.numeric import clamp_non_negative, round_for_comparison
from fieldsky.operators.degree_days import (
    degree_days,
    midrange_temperature,
    cross_join_crops,
)
from fieldsky.operators.evapotranspiration import water_balance
from fieldsky.operators.relational import join_lookup, join_salted, with_shuffle_hint

_SEASON_KEY = ["station_id", "crop", "planted_on"]


def filter_valid_plantings(plantings: DataFrame, crops: DataFrame) -> DataFrame:
    """Keep plantings with a station, a date and a known crop with a positive season length, adding the crop columns."""
    cleaned = plantings.dropna(subset=["station_id", "planted_on"]).withColumn(
        "crop", F.lower(F.trim("crop"))
    )
    return join_lookup(
        cleaned, crops.filter(F.col("season_days") > 0).drop("notes"), ["crop"], "inner"
    )


def _join_season_days(
    valid_plantings: DataFrame, daily: DataFrame, *crop_columns: str
) -> DataFrame:
    """Join each distinct season to the ``daily`` rows in its date range, adding a 0-based ``day_no``.

    Including the month in the join key avoids matching each season against its station's entire history.
    """
    last_day = F.date_add("planted_on", F.col("season_days") - 1)
    season_months = (
        valid_plantings.select(*_SEASON_KEY, "season_days", *crop_columns)
        .distinct()
        .withColumn(
            "month_no",
            F.explode(F.sequence(month_index("planted_on"), month_index(last_day))),
        )
    )
    return (
        with_shuffle_hint(season_months)
        .join(
            daily.withColumn("month_no", month_index("obs_date")),
            ["station_id", "month_no"],
        )
        .filter(F.col("obs_date").between(F.col("planted_on"), last_day))
        .withColumn("day_no", F.datediff("obs_date", "planted_on"))
    )


def gdd_since_planting(
    plantings: DataFrame, crops: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute each planting's accumulated growing degree days over its season and the date it reached maturity."""
    valid_plantings = filter_valid_plantings(plantings, crops)
    temperatures = daily.select(
        "station_id", "obs_date", midrange_temperature().alias("t_mean_c")
    ).dropna()
    cumulative_window = (
        Window.partitionBy(*_SEASON_KEY)
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seasons = (
        _join_season_days(valid_plantings, temperatures, "base_temp_c", "maturity_gdd")
        .withColumn("gdd", degree_days(F.col("t_mean_c"), F.col("base_temp_c")))
        .withColumn(
            "mature",
            round_for_comparison(F.sum("gdd").over(cumulative_window))
            >= F.col("maturity_gdd"),
        )
        .groupBy(*_SEASON_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.sum("gdd").alias("gdd_total"),
            F.min(F.when(F.col("mature"), F.col("obs_date"))).alias("maturity_date"),
        )
    )
    return (
        _join_seasons_to_plantings(valid_plantings, seasons, "left")
        .select("planting_id", *_SEASON_KEY, "n_days", "gdd_total", "maturity_date")
        .fillna(0, ["n_days", "gdd_total"])
    )


def _join_seasons_to_plantings(
    valid_plantings: DataFrame, seasons: DataFrame, how: str
) -> DataFrame:
    planting_areas = valid_plantings.select("planting_id", *_SEASON_KEY, "area_ha")
    return join_salted(
        planting_areas, seasons, _SEASON_KEY, how, spread_by=F.hash("planting_id")
    )


def _daily_water_need() -> Column:
    """Return the crop's water requirement on ``day_no``, or null if the crop coefficient, ET0 or rainfall is missing.

    The first quarter of the season uses ``kc_ini``, the last quarter ``kc_end`` and the rest ``kc_mid``.
    """
    scaled_day_no = F.col("day_no").cast("long") * 4
    season_length = F.col("season_days").cast("long")
    coefficient = (
        F.when(scaled_day_no < season_length, F.col("kc_ini"))
        .when(scaled_day_no >= season_length * 3, F.col("kc_end"))
        .otherwise(F.col("kc_mid"))
    )
    need_mm = coefficient * F.col("et0_mm_day")
    return F.when(
        need_mm.isNotNull() & F.col("precip_mm").isNotNull(),
        clamp_non_negative(need_mm),
    )


def _compute_water_needs(valid_plantings: DataFrame, balance: DataFrame) -> DataFrame:
    """Compute ``need_mm`` for each day of each season, dropping days where it is null."""
    valid_balance = balance.select(
        "station_id", "obs_date", "et0_mm_day", "precip_mm"
    ).dropna()
    daily_needs = _join_season_days(
        valid_plantings, valid_balance, "kc_ini", "kc_mid", "kc_end"
    ).withColumn("need_mm", _daily_water_need())
    return daily_needs.filter(F.col("need_mm").isNotNull())


def crop_water_requirement(
    plantings: DataFrame, crops: DataFrame, balance: DataFrame
) -> DataFrame:
    """Compute each planting's seasonal water requirement and rainfall, and the shortfall in mm and cubic metres."""
    valid_plantings = filter_valid_plantings(plantings, crops)
    seasons = (
        _compute_water_needs(valid_plantings, balance)
        .groupBy(*_SEASON_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.sum("need_mm").alias("need_mm"),
            F.sum("precip_mm").alias("rain_mm"),
        )
    )
    total_columns = ["n_days", "need_mm", "rain_mm"]
    shortfall_mm = clamp_non_negative(F.col("need_mm") - F.col("rain_mm"))
    # One millimetre over a hectare is ten cubic metres.
    shortfall_m3 = 10 * F.col("area_ha") * shortfall_mm
    return (
        _join_seasons_to_plantings(valid_plantings, seasons, "left")
        .fillna(0, total_columns)
        .select(
            "planting_id",
            *total_columns,
            shortfall_mm.alias("shortfall_mm"),
            shortfall_m3.alias("shortfall_m3")
        )
    )


def irrigation_schedule(
    plantings: DataFrame, crops: DataFrame, balance: DataFrame, trigger_mm: float = 40.0
) -> DataFrame:
    """Return an irrigation event for each day on which a planting's water deficit reaches ``trigger_mm``.

    The deficit accumulates the daily requirement minus rainfall, is clamped at zero, and resets after each irrigation.
    """

    def update_state(state: Column, day: Column) -> Column:
        deficit = clamp_non_negative(
            state["deficit"] + day["need_mm"] - day["precip_mm"]
        )
        irrigation = F.struct(
            day["obs_date"].alias("obs_date"), deficit.alias("amount_mm")
        )
        irrigated_state = F.struct(
            F.lit(0.0).alias("deficit"),
            F.array_append(state["done"], irrigation).alias("done"),
        )
        return F.when(deficit >= trigger_mm, irrigated_state).otherwise(
            state.withField("deficit", deficit)
        )

    initial_state = F.struct(F.lit(0.0), F.array()).cast(
        "struct<deficit: double, done: array<struct<obs_date: date, amount_mm: double>>>"
    )
    sorted_days = F.sort_array(
        F.collect_list(F.struct("obs_date", "need_mm", "precip_mm"))
    )
    valid_plantings = filter_valid_plantings(plantings, crops)
    seasons = (
        _compute_water_needs(valid_plantings, balance)
        .groupBy(*_SEASON_KEY)
        .agg(
            F.aggregate(
                sorted_days, initial_state, update_state, lambda state: state["done"]
            ).alias("irrigations")
        )
    )
    return (
        _join_seasons_to_plantings(valid_plantings, seasons, "inner")
        .select("planting_id", F.posexplode("irrigations").alias("index", "irrigation"))
        .select(
            "planting_id", (F.col("index") + 1).alias("irrigation_no"), "irrigation.*"
        )
    )


def _sowing_date_index(day: Column) -> Column:
    """Return a sequential index that increments on the 1st, 11th and 21st of every month."""
    return (month_index(day) - 1) * 3 + F.least(
        F.floor((F.dayofmonth(day) - 1) / 10), F.lit(2)
    ).cast("int")


def _sowing_date(index: Column) -> Column:
    year = F.floor(index / 36).cast("int")
    month = F.floor(index % 36 / 3).cast("int") + 1
    return F.make_date(year, month, index % 3 * 10 + 1)


def sowing_calendar(crops: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate season outcomes over all years by station, crop and sowing date (1st, 11th and 21st of each month).

    A season is included if at least 80% of its days have a non-null water requirement. The metrics are the mean and
    80th percentile of the shortfall, and the share of seasons in which the crop matures. Daily rows are repartitioned
    by station before being exploded by crop and sowing date, so the exploded rows are aggregated without a shuffle.
    """
    temperatures = daily.withColumn("midrange_c", midrange_temperature()).filter(
        F.col("midrange_c").isNotNull()
    )
    balance = water_balance(temperatures, keep=["midrange_c"]).repartition("station_id")
    first_index = _sowing_date_index(F.date_sub("obs_date", "season_days")) + 1
    last_index = _sowing_date_index(F.col("obs_date"))
    need_mm = F.col("need_mm")
    gdd = degree_days(F.col("midrange_c"), F.col("base_temp_c"))
    seasons = (
        cross_join_crops(balance, crops.filter(F.col("season_days") > 0).drop("notes"))
        .withColumn(
            "sowing",
            F.explode(
                F.when(first_index <= last_index, F.sequence(first_index, last_index))
            ),
        )
        .withColumn("planted_on", _sowing_date(F.col("sowing")))
        .withColumn("day_no", F.datediff("obs_date", "planted_on"))
        .withColumn("need_mm", _daily_water_need())
        .groupBy(*_SEASON_KEY, "season_days", "maturity_gdd")
        .agg(
            F.count(need_mm).alias("n_days"),
            clamp_non_negative(F.sum(need_mm - F.col("precip_mm"))).alias(
                "shortfall_mm"
            ),
            (round_for_comparison(F.sum(gdd)) >= F.col("maturity_gdd"))
            .cast("double")
            .alias("matured"),
        )
        .filter(5 * F.col("n_days") >= 4 * F.col("season_days").cast("long"))
    )
    sowing_keys = [
        F.month("planted_on").alias("sowing_month"),
        F.dayofmonth("planted_on").alias("sowing_day"),
    ]
    return seasons.groupBy("station_id", "crop", *sowing_keys).agg(
        F.count("*").alias("n_seasons"),
        F.avg("shortfall_mm").alias("mean_shortfall_mm"),
        F.percentile("shortfall_mm", 0.8).alias("p80_shortfall_mm"),
        F.avg("matured").alias("matured_share"),
    )
