"""Training history per athlete: heart rate, zones, workouts and best efforts."""
