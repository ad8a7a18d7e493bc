"""Models trained on the silver layer. Training and scoring both run on the executors."""
