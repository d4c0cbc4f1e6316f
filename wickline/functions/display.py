"""Display formatting for probabilities, prices and changes. Ties are rounded away from zero."""


def direction(probability: str) -> str:
    """Return `up` if the probability is at least 0.5, otherwise `down`; null for null input."""
    return f"CASE WHEN {probability} >= 0.5 THEN 'up' WHEN {probability} < 0.5 THEN 'down' END"


def confidence(probability: str) -> str:
    """Return the probability's distance from 0.5, scaled to the range 0 to 100."""
    return f"(200 * abs({probability} - 0.5))"


def price_text(usd: str) -> str:
    """Format a price with up to three decimals, e.g. `$3,249.6`. A null or zero price is shown as `loading...`."""
    digits = rf"regexp_replace(format_string('%,.3f', {usd}), r'\.?0{{0,3}}\z', '')"
    return f"IF({usd} != 0, concat('$', {digits}), 'loading...')"


def change_text(percent: str) -> str:
    """Format a change, e.g. `+1.20% (24h)`. The sign is taken before rounding, so a tiny drop is shown as `-0.00`."""
    text = (
        f"format_string('%s%.2f%% (24h)', IF({percent} < 0, '-', '+'), abs({percent}))"
    )
    return f"IF({percent} IS NULL, NULL, {text})"


def format_percent(fraction: str) -> str:
    """Format a fraction, e.g. `52.0%`. Rounds before scaling so that floating-point error cannot affect ties."""
    return f"IF({fraction} IS NULL, NULL, format_string('%.1f%%', 100 * round({fraction}, 3)))"
