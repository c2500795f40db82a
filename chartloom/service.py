"""Configuration of the music service's URI, link and endpoint formats.

Each field can be set for a session as `spark.chartloom.service.<field>`, or on the command line.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.chartloom.service."


@dataclass(frozen=True)
class ServiceConfig:
    """Service URI and URL formats, with their defaults.

    The `chart_url` template takes a market and a date; `lookup_url` takes an entity type and an id.
    """

    uri_prefix: str = "music:track:"
    link_host: str = "open.music.example"
    link_key: str = "web"
    chart_url: str = "https://charts.music.example/view/regional-%s-weekly/%s"
    lookup_url: str = "https://api.music.example/v1/%ss/%s"


def get_service_config() -> ServiceConfig:
    """Return the service configuration of the active Spark session."""
    conf = SparkSession.active().conf
    defaults = asdict(ServiceConfig())
    return ServiceConfig(
        **{name: conf.get(SETTING_PREFIX + name, defaults[name]) for name in defaults}
    )
