"""Jobs that train, evaluate, save and apply predictive models with Spark ML."""
