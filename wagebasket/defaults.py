"""Default settings for the study."""

# Values of payroll.value_type_code for mean monthly wage and headcount.
WAGE_TYPE = 5958
HEADCOUNT_TYPE = 4120

# Maximum industry name length, in characters, accepted by the wage and price mart.
MAX_BRANCH_LENGTH = 70

# A government type that contains one of these marks a dependent area, not a sovereign state.
DEPENDENCY_TERMS = ("Territory", "of", "administrated", "occupied")

# Inclusive year range and continent covered by the GDP mart.
GDP_YEARS = (2000, 2021)
CONTINENT = "Europe"

# Source country of the wage and price data, and the GDP growth above which a year is a boom.
HOME_COUNTRY = "Czech republic"
BOOM_GROWTH_PCT = 5

# Staple foods (milk and bread), and the first and last year with both wage and price data.
STAPLES = ("Mléko polotučné pasterované", "Chléb konzumní kmínový")
PRICE_YEARS = (2006, 2018)

# Difference between the first and last year of the wage data and of the price data.
WAGE_SPAN = 21
PRICE_SPAN = 12

# Price growth is flagged when it exceeds wage growth by more than this many percentage points.
GAP_POINTS = 10
