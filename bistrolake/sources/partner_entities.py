"""Target entities and schemas that partner files can be mapped to."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A Bronze table, its DDL schema (``name type`` pairs) and the columns required for a complete record."""

    table: str
    schema: str
    required: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))


_REPORT_DDL = """report_start date, report_end date, report_generated_on date,
    terminal_start string, terminal_end string, turn string"""
_SALES_DDL = f"""{_REPORT_DDL}, department_code bigint, department_name string, article_code bigint, article_name string,
    units double, amount double"""
_SALES_REQUIRED = ("department_code", "article_code", "units", "amount")

# Keyed by the entity name used in column mappings.
ENTITIES = {
    "reservas": Entity(
        "reservations",
        """reservation_date date, reservation_time string, reservation_datetime timestamp, created_date date,
        created_time string, created_datetime timestamp, status string, shift string, people bigint, origin string,
        referrer string, restaurant string, reservation_type string, table_no string, dining_zone string,
        entered_by string, group_name string, reference_note string, reference_code string""",
        ("reservation_date", "status", "shift", "people"),
    ),
    "tickets": Entity(
        "tickets",
        f"{_REPORT_DDL}, ticket_date date, document_id string, document_total double, receipt_count bigint",
        ("ticket_date", "document_total"),
    ),
    "ventas": Entity("article_sales", _SALES_DDL, _SALES_REQUIRED),
    "total_articles": Entity("article_summaries", _SALES_DDL, _SALES_REQUIRED),
    "tips": Entity(
        "tips",
        f"{_REPORT_DDL}, document_id string, document_amount double, tip double, document_total double",
        ("document_id", "tip"),
    ),
    "articulos": Entity(
        "articles",
        """article_code bigint, article_name string, article_short_name string, department_code bigint,
        department_name string""",
        ("article_code", "article_name"),
    ),
    "departamentos": Entity(
        "departments",
        "department_code bigint, department_name string, department_short_name string",
        ("department_code", "department_name"),
    ),
    "menu": Entity(
        "menu",
        "article_code bigint, article_name string",
        ("article_code", "article_name"),
    ),
    "festivos": Entity(
        "holidays",
        "fecha date, festivo_nombre string, es_festivo boolean, dia_semana string, nivel string",
        ("fecha", "festivo_nombre"),
    ),
    "eventos": Entity(
        "events",
        """event_id string, fecha_inicio date, fecha_fin date, nombre_evento string, categoria string,
        proximidad string, impacto_esperado string, intensidad_sugerida bigint, direccion_demanda string""",
        ("fecha_inicio", "nombre_evento"),
    ),
    "meteo_diaria": Entity(
        "daily_weather",
        """weather_date date, temperature_2m_mean double, temperature_2m_max double, temperature_2m_min double,
        precipitation_sum double, rain_sum double, precipitation_hours double, wind_speed_10m_max double,
        sunshine_duration double""",
        ("weather_date", "temperature_2m_mean"),
    ),
    "meteo_horaria": Entity(
        "hourly_weather",
        "observed_at timestamp, temperature_2m double, weather_code bigint, rain double",
        ("observed_at", "temperature_2m"),
    ),
    "facturas": Entity(
        "invoices",
        """ticket_id string, archivo_pdf string, ruta_pdf string, restaurante string, cif string, telefono string,
        mesa string, fecha date, hora string, base double, porcentaje_iva double, iva double, total double,
        efectivo double, tarjeta double, num_items bigint, suma_items double, diferencia_total_vs_items double,
        cuadra_total boolean""",
        ("ticket_id", "fecha", "total"),
    ),
}
