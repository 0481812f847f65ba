"""Models that help editors enrich and clean content. Each reserves a holdout set for evaluation."""

from rehome.learning.majors import suggest_majors
from rehome.learning.spam import flag_spam_terms
from rehome.learning.text import predict_need_flag, suggest_categories

__all__ = [
    "flag_spam_terms",
    "predict_need_flag",
    "suggest_categories",
    "suggest_majors",
]
