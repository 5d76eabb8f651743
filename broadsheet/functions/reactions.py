"""User reaction types, and the ratings and popularity scores that the recommenders derive from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions import as_column

CLICK = "click"
LIKE = "like"
HATE = "hate"
# Marks a stored row with no activity yet. Valid only as a state, never as an action.
PLACEHOLDER = "none"

OPINIONS = (LIKE, HATE)
ACTIONS = (CLICK, LIKE, HATE)

# Rating for each reaction state; any other state is rated 0.
RATINGS = {LIKE: 1.0, HATE: -1.0, CLICK: 0.5}

# (click weight, like weight) for the popularity score.
POPULARITY_WEIGHTS = (0.5, 0.5)


def state_indicator(state: Column | str, value: str) -> Column:
    """Return 1 if the state equals `value`, else 0. Never null."""
    return as_column(state).eqNullSafe(value).cast("int")


def state_count_delta(
    old_state: Column | str, new_state: Column | str, value: str
) -> Column:
    """Return how a state transition changes the number of users in state `value`: -1, 0 or 1."""
    return state_indicator(new_state, value) - state_indicator(old_state, value)


def reaction_rating(react: Column | str) -> Column:
    """Map a reaction state to its rating, as a non-null float."""
    cases = [
        F.when(as_column(react) == state, rating) for state, rating in RATINGS.items()
    ]
    return F.coalesce(*cases, F.lit(0.0)).cast("float")


def popularity_score(
    clicks: Column | str = "click_count",
    likes: Column | str = "like_count",
    weights: tuple[float, float] = POPULARITY_WEIGHTS,
) -> Column:
    """Return the weighted sum of clicks and likes, or null if either is null. Hates and article age are ignored."""
    click_weight, like_weight = weights
    return click_weight * as_column(clicks) + like_weight * as_column(likes)
