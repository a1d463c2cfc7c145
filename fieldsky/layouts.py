"""Historical layouts of the logger sheets: column schemas and the offsets of header and data rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from fieldsky.schema import MEASURES, columns_ddl

FIRST_YEAR = 1997


@dataclass(frozen=True, eq=False)
class Layout:
    """One version of the logger schema and its mapping to the silver measures.

    ``time_cells`` is either one timestamp column or a day-of-year and an HHMM column. A measure listed in
    ``installed_in`` is ignored in sheets from before its installation year, regardless of the cell values.
    """

    name: str
    equipment_era: str
    cells: tuple[str, ...]
    time_cells: tuple[str, ...]
    measure_cells: Mapping[str, str]
    installed_in: Mapping[str, int] = field(default_factory=dict)

    @property
    def has_timestamp(self) -> bool:
        """Whether the layout has a single timestamp column rather than separate day-of-year and HHMM columns."""
        return len(self.time_cells) == 1

    @property
    def columns(self) -> tuple[str, ...]:
        """Bronze column names for this layout: key columns, then sheet columns, then lineage columns."""
        return (
            "station_id",
            "row_no",
            *self.cells,
            "source_year",
            "source_url",
            "ingested_at",
        )

    @property
    def schema(self) -> str:
        """Bronze schema as a DDL string. All non-key columns are strings."""
        return f"{columns_ddl(self.columns[:2], 'bigint')}, {columns_ddl(self.columns[2:], 'string')}"


_SHARED_MAPPINGS_UNTIL_2016 = {
    "tar_avg": "tar",
    "ur_inst": "ur",
    "qg_avg": "rad_solar",
    "par_avg": "par",
    "rn_avg": "rad_liq",
}

# The two oldest layouts each have two "Vento" columns, disambiguated by position: vento_4 is wind speed in
# ERA1A and wind direction in ERA1B.
ERA1A = Layout(
    name="era1a",
    equipment_era="Era 1a",
    cells=tuple(
        "dia_juliano horario tar ur vento_4 vento_5 rad_solar par rad_liq niv_tanq chuva".split()
    ),
    time_cells=("dia_juliano", "horario"),
    measure_cells={
        **_SHARED_MAPPINGS_UNTIL_2016,
        "vvento_ms_avg": "vento_4",
        "dvento_g": "vento_5",
        "chuva_mm": "chuva",
    },
)
ERA1B = Layout(
    name="era1b",
    equipment_era="Era 1b",
    cells=tuple(
        "dia_juliano horario tar vento_3 vento_4 rad_solar par rad_liq ur chuva f_c_s".split()
    ),
    time_cells=("dia_juliano", "horario"),
    measure_cells={
        **_SHARED_MAPPINGS_UNTIL_2016,
        "vvento_ms_avg": "vento_3",
        "dvento_g": "vento_4",
        "chuva_mm": "chuva",
    },
)
ERA2 = Layout(
    name="era2",
    equipment_era="Era 2",
    cells=tuple(
        "dia horas tar vento dir_ven desv_pad rad_solar par rad_liq ur precip".split()
    ),
    time_cells=("dia", "horas"),
    measure_cells={
        **_SHARED_MAPPINGS_UNTIL_2016,
        "vvento_ms_avg": "vento",
        "dvento_g": "dir_ven",
        "chuva_mm": "precip",
        "dvento_sd1_wvt": "desv_pad",
    },
)
ERA3 = Layout(
    name="era3",
    equipment_era="Era 3",
    cells=("timestamp_text", "record_no", *MEASURES),
    time_cells=("timestamp_text",),
    measure_cells={measure: measure for measure in MEASURES},
    installed_in=dict.fromkeys(MEASURES[9:], 2017),
)

LAYOUTS = (ERA1A, ERA1B, ERA2, ERA3)
EQUIPMENT_ERAS = tuple(layout.equipment_era for layout in LAYOUTS)
KNOWN_COLUMNS = tuple(
    dict.fromkeys(cell for layout in LAYOUTS for cell in layout.cells)
)

# Sheet columns map to layout columns by lower-cased name. These two aliases are also accepted.
COLUMN_ALIASES = {"timestamp": "timestamp_text", "record": "record_no"}


@dataclass(frozen=True)
class Section:
    """A header row and its data rows. Row indexes are zero-based and start after the sheet's title line."""

    layout: Layout
    header_row: int
    first_row: int
    last_row: int | None = None
    table_suffix: str = ""


# Sheet sections, keyed by the last year in which the format was used; None is the current format.
# The logger was replaced during 2016, so that year's sheet has two sections.
SECTIONS_BY_END_YEAR: dict[int | None, tuple[Section, ...]] = {
    1999: (Section(ERA1A, header_row=11, first_row=14),),
    2002: (Section(ERA1B, header_row=11, first_row=14),),
    2015: (Section(ERA2, header_row=14, first_row=17),),
    2016: (
        Section(ERA2, header_row=14, first_row=17, last_row=6094, table_suffix="_s1"),
        Section(ERA3, header_row=6099, first_row=6102, table_suffix="_s2"),
    ),
    2023: (Section(ERA3, header_row=6, first_row=9),),
    None: (Section(ERA3, header_row=2, first_row=5),),
}

# Report labels for the sheet formats, with their first and last years. These differ from the equipment eras.
LAYOUT_ERA_LABELS = {
    "Era 1 (1997–2002)": (1997, 2002),
    "Era 2 (2003–2016)": (2003, 2016),
    "Era 3 (2017–2023)": (2017, 2023),
    "Era 4 (2024–present)": (2024, 9998),
}


def get_layouts_for_year(year: int) -> list[Layout]:
    """Return the layouts used in the given year's sheet."""
    sections = next(
        year_sections
        for end_year, year_sections in SECTIONS_BY_END_YEAR.items()
        if end_year is None or year <= end_year
    )
    return [section.layout for section in sections]
