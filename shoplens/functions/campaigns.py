"""Labels for rows that came through a campaign and rows that didn't."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAMPAIGN = "Campaign"
#: The label of the others: as sales reports write it, and as funnels do.
NO_CAMPAIGN_SALES, NO_CAMPAIGN_FUNNEL = "Non Campaign", "Non_Campaign"


def campaign_label(campaign_id: Column | str = "campaign_id", without: str = NO_CAMPAIGN_SALES) -> Column:
    """``Campaign`` for rows with a campaign id, ``without`` for the rest."""
    c = F.col(campaign_id) if isinstance(campaign_id, str) else campaign_id
    return F.when(c.isNotNull(), F.lit(CAMPAIGN)).otherwise(F.lit(without))
