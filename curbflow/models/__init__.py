"""Models trained on trip data: pay, ride time, wait time, demand, zone types and anomalies."""
