"""Migration jobs for the full site and for individual content types."""

from rehome.migration.backups import back_up_target, restore_target, roll_back_migration
from rehome.migration.coercion import coerce_site_into_target
from rehome.migration.cut_over import (
    cut_over_site,
    stage_site,
    switch_back,
    switch_site,
)
from rehome.migration.dumps import load_dump
from rehome.migration.merging import merge_site_into_target
from rehome.migration.posts import (
    conform_posts,
    migrate_post_attributes,
    migrate_posts,
    migrate_posts_with_options,
    number_attribute_rows,
)
from rehome.migration.taxonomies import (
    migrate_categories,
    migrate_classes,
    migrate_degrees,
    migrate_majors,
    migrate_term_links,
    migrate_vocabulary,
    recount_terms,
)
from rehome.migration.verification import compare_targets, verify_target

__all__ = [
    "back_up_target",
    "coerce_site_into_target",
    "compare_targets",
    "conform_posts",
    "cut_over_site",
    "load_dump",
    "merge_site_into_target",
    "migrate_categories",
    "migrate_classes",
    "migrate_degrees",
    "migrate_majors",
    "migrate_post_attributes",
    "migrate_posts",
    "migrate_posts_with_options",
    "migrate_term_links",
    "migrate_vocabulary",
    "number_attribute_rows",
    "recount_terms",
    "restore_target",
    "roll_back_migration",
    "stage_site",
    "switch_back",
    "switch_site",
    "verify_target",
]
