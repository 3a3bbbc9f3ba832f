"""Analytics on the cleaned and merged race data: standings, pit strategy, form and ratings."""
