"""Explicit schemas for the source and target site tables. Schemas are never inferred."""

from rehome.schema import Table, columns

NODES = Table(
    "d_node",
    columns(
        nid="bigint",
        vid="bigint",
        uid="bigint",
        type="string",
        title="string",
        status="int",
        created="bigint",
        changed="bigint",
    ),
    key=("nid",),
    split_by="nid",
)
REVISIONS = Table(
    "d_node_revisions",
    columns(
        vid="bigint",
        body="string",
        teaser="string",
        nid="bigint",
        uid="bigint",
        saved="bigint",
    ),
    key=("vid",),
    split_by="vid",
)
ALIASES = Table("d_url_alias", columns(src="string", dst="string"), split_by="src")
TERM_DATA = Table(
    "d_term_data",
    columns(tid="bigint", name="string", description="string"),
    key=("tid",),
    split_by="tid",
)
HIERARCHY = Table(
    "d_term_hierarchy",
    columns(tid="bigint", parent="bigint"),
    key=("tid", "parent"),
    split_by="tid",
)
TERM_NODES = Table("d_term_node", columns(nid="bigint", tid="bigint"), split_by="nid")
SEARCH_INDEX = Table(
    "d_search_index",
    columns(sid="bigint", word="string", type="string"),
    split_by="sid",
)
CLASS_VALUES = Table(
    "d_content_field_class",
    columns(nid="bigint", vid="bigint", field_class_value="string"),
    split_by="vid",
)
MAJOR_VALUES = Table(
    "d_content_field_fields",
    columns(nid="bigint", vid="bigint", field_fields_value="string"),
    split_by="vid",
)
FIELDS = Table(
    "d_content_type_scholarship",
    columns(
        nid="bigint",
        vid="bigint",
        field_need_value="string",
        field_uf_value="string",
        field_gpa_value="decimal(3,2)",
        field_deadline_value="string",
        field_value_value="string",
        field_expire_value="string",
    ),
    key=("vid",),
    split_by="vid",
)
SOURCE_TABLES = (
    NODES,
    REVISIONS,
    ALIASES,
    TERM_DATA,
    HIERARCHY,
    TERM_NODES,
    SEARCH_INDEX,
    CLASS_VALUES,
    MAJOR_VALUES,
    FIELDS,
)


def source_table(name: str) -> Table:
    """Look up a source table definition by name."""
    for table in SOURCE_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"{name} is none of {', '.join(table.name for table in SOURCE_TABLES)}"
    )


# Two reference tables are stored with the source data but are not part of the source site: the lookup table
# of major codes, and the terms that exist in the target site before the migration.
MAJOR_CODES = Table(
    "major_codes", columns(code="bigint", label="string"), key=("code",)
)
EXISTING_TERMS = Table(
    "target_terms",
    columns(
        term_id="bigint",
        name="string",
        slug="string",
        term_group="bigint",
        term_taxonomy_id="bigint",
        taxonomy="string",
    ),
    key=("term_id",),
    split_by="term_id",
)

POSTS = Table(
    "wp_posts",
    columns(
        id="bigint",
        post_author="bigint",
        post_date="timestamp_ntz",
        post_content="string",
        post_title="string",
        post_excerpt="string",
        post_name="string",
        post_modified="timestamp_ntz",
        post_type="string",
        post_status="string",
    ),
    key=("id",),
    defaults={
        "post_author": 0,
        "post_content": "",
        "post_title": "",
        "post_excerpt": "",
        "post_name": "",
    },
    split_by="id",
)
POSTMETA = Table(
    "wp_postmeta",
    columns(post_id="bigint", meta_key="string", meta_value="string"),
    key=("post_id", "meta_key"),
    split_by="post_id",
)
TERMS = Table(
    "wp_terms",
    columns(term_id="bigint", name="string", slug="string", term_group="bigint"),
    key=("term_id",),
    defaults={"name": "", "slug": "", "term_group": 0},
    split_by="term_id",
)
TAXONOMY = Table(
    "wp_term_taxonomy",
    columns(
        term_taxonomy_id="bigint",
        term_id="bigint",
        taxonomy="string",
        description="string",
        parent="bigint",
        count="bigint",
    ),
    key=("term_taxonomy_id",),
    defaults={"description": "", "parent": 0, "count": 0},
    split_by="term_taxonomy_id",
)
RELATIONSHIPS = Table(
    "wp_term_relationships",
    columns(object_id="bigint", term_taxonomy_id="bigint"),
    key=("object_id", "term_taxonomy_id"),
    split_by="object_id",
)

# The migration truncates these two tables and leaves them empty.
COMMENTS = Table(
    "wp_comments",
    columns(comment_id="bigint", comment_post_id="bigint", comment_content="string"),
    key=("comment_id",),
)
BOOKMARKS = Table(
    "wp_links",
    columns(link_id="bigint", link_url="string", link_name="string"),
    key=("link_id",),
)
TARGET_TABLES = (POSTS, POSTMETA, TERMS, TAXONOMY, RELATIONSHIPS, COMMENTS, BOOKMARKS)
