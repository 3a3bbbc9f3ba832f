"""Statistical models of race data. Predictive models are trained on earlier seasons and evaluated on later ones."""
