"""Models trained on the silver layer. Predictive models hold out the end of the period and also return the holdout."""
