"""Site-specific migration configuration."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

from rehome.functions.text import normalize_name_str

# Degrees a scholarship can be open to, in id assignment order.
DEGREES = ("Undergraduate", "Graduate", "Professional")

# Labels for the class standing codes stored in the source.
CLASS_STANDINGS = {
    1: "High School Senior",
    2: "College Freshman",
    3: "College Sophomore",
    4: "College Junior",
    5: "College Senior",
    6: "Graduate Student",
}

# Empty paragraphs that the source site's editor leaves in post bodies, in removal order.
EMPTY_PARAGRAPHS = ("<p>&nbsp;</p>", '<p class="italic">&nbsp;</p>')

# Typical value for ``spam_name_bytes``: names of at least this many bytes are treated as spam.
SPAM_NAME_BYTES = 50


@dataclass(frozen=True)
class Field:
    """Mapping from a column of the source fields table to an attribute.

    Attributes:
        key: The attribute's ``meta_key``. Defaults to the column name.
        keep_null: Whether to emit a row for null values.
        cut: If set, truncate the value to this many code points.
    """

    column: str
    key: str | None = None
    keep_null: bool = False
    cut: int | None = None

    @property
    def meta_key(self) -> str:
        return self.key or self.column


# Both flags emit a row even when null, and the deadline is truncated to its date part.
SCHOLARSHIP_FIELDS = (
    Field("field_need_value", keep_null=True),
    Field("field_uf_value", keep_null=True),
    Field("field_gpa_value"),
    Field("field_deadline_value", cut=10),
    Field("field_value_value"),
    Field("field_expire_value"),
)

# All taxonomies, in term id assignment order.
TAXONOMIES = ("category", "degree", "class", "major")


@dataclass(frozen=True)
class MigrationConfig:
    """Migration settings.

    Attributes:
        post_types: Mapping from each node type to migrate to its target post type.
        time_zone: IANA time zone used for local post dates.
        strip_fragments: Literal strings removed from every body, in order.
        flatten_names: Whether to use only the last path segment of an alias as the post name.
        spam_name_bytes: If set, only terms whose names are shorter than this many bytes become categories.
        degrees: The fixed terms of the degree taxonomy.
        degree_index_type: The type of the search index rows that contain degree names.
        class_standings: Code-to-label mapping for the class taxonomy.
        unknown_major: If set, the fallback major, such as 'Others', for values with no matching code.
        fields: Fields to migrate as attributes, with their keys, null handling and truncation lengths.
        taxonomy_names: Overrides for the names of the migrated taxonomies in the target.
        tag_renames: Old-to-new name mapping for the existing taxonomies that retagging renames.
        ignore_accents: Whether name matching is accent-insensitive as well as case-insensitive.
    """

    post_types: Mapping[str, str] = field(
        default_factory=lambda: {"scholarship": "post"}
    )
    time_zone: str = "UTC"
    strip_fragments: Sequence[str] = EMPTY_PARAGRAPHS
    flatten_names: bool = True
    spam_name_bytes: int | None = None
    degrees: Sequence[str] = DEGREES
    degree_index_type: str = "field_15"
    class_standings: Mapping[int, str] = field(
        default_factory=lambda: dict(CLASS_STANDINGS)
    )
    unknown_major: str | None = None
    fields: Sequence[Field] = SCHOLARSHIP_FIELDS
    taxonomy_names: Mapping[str, str] = field(default_factory=dict)
    tag_renames: Mapping[str, str] = field(
        default_factory=lambda: {"post_tag": "category"}
    )
    ignore_accents: bool = False

    def __post_init__(self) -> None:
        ZoneInfo(self.time_zone)
        for name in ("post_types", "degrees", "class_standings", "fields"):
            if not getattr(self, name):
                raise ValueError(f"{name} must not be empty")
        if len(self.degrees_by_folded_name) < len(self.degrees):
            raise ValueError(
                "degrees must differ in more than case and trailing spaces"
            )
        if len({field_spec.meta_key for field_spec in self.fields}) < len(self.fields):
            raise ValueError("fields must have different keys")
        target_names = set(map(self.target_taxonomy, TAXONOMIES))
        if set(self.taxonomy_names) - set(TAXONOMIES) or len(target_names) < len(
            TAXONOMIES
        ):
            raise ValueError(
                f"taxonomy_names must keep {', '.join(TAXONOMIES)} apart and name no others"
            )

    def target_taxonomy(self, taxonomy: str) -> str:
        """Return the name of a migrated taxonomy in the target."""
        return self.taxonomy_names.get(taxonomy, taxonomy)

    @property
    def degrees_by_folded_name(self) -> dict[str, str]:
        """Degrees keyed by normalized name."""
        return {
            normalize_name_str(degree, self.ignore_accents): degree
            for degree in self.degrees
        }

    @classmethod
    def from_json(cls, text: str) -> "MigrationConfig":
        """Parse settings from a JSON object, using defaults for omitted keys."""
        settings = json.loads(text)
        if "class_standings" in settings:
            settings["class_standings"] = {
                int(k): v for k, v in settings["class_standings"].items()
            }
        if "fields" in settings:
            settings["fields"] = tuple(
                Field(**field_spec) for field_spec in settings["fields"]
            )
        return cls(**settings)


DEFAULT_CONFIG = MigrationConfig()
