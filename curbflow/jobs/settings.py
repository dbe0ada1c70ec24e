"""Job input paths, output paths and object store settings, read from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class JobSettings:
    """Settings read lazily from the environment, so a job requires only the variables it uses."""

    environment: Mapping[str, str] = field(
        default_factory=lambda: os.environ, repr=False
    )

    @property
    def trips_path(self) -> str:
        """Path to the trips CSV file or directory. Files must have a header row."""
        return self._location("CURBFLOW_TRIPS", "DATA_REPOSITORY_BUCKET")

    @property
    def zones_path(self) -> str:
        """Path to the zones CSV file or directory. Files must have a header row."""
        return self._location("CURBFLOW_ZONES", "DATA_REPOSITORY_BUCKET")

    @property
    def output_path(self) -> str:
        """Output directory for exports and reports. Defaults to the root of the output bucket."""
        bucket = self.environment.get("BUCKET_NAME")
        if bucket and not self.environment.get("CURBFLOW_OUTPUT"):
            return f"s3a://{bucket}"
        return self._location("CURBFLOW_OUTPUT", "BUCKET_NAME")

    @property
    def has_output(self) -> bool:
        """Whether an output location is configured."""
        return bool(
            self.environment.get("CURBFLOW_OUTPUT")
            or self.environment.get("BUCKET_NAME")
        )

    def spark_settings(self) -> dict[str, str]:
        """Return Spark config for an S3-compatible store. Credentials default to the cluster's."""
        s3a_conf = {}
        if endpoint := self.environment.get("S3_ENDPOINT_URL"):
            port = self.environment.get("BUCKET_PORT")
            s3a_conf["endpoint"] = f"{endpoint}:{port}" if port else endpoint
            s3a_conf["path.style.access"] = "true"
            s3a_conf["connection.ssl.enabled"] = str(
                self._flag("CURBFLOW_S3_TLS", True)
            ).lower()
        if access_key := self.environment.get("AWS_ACCESS_KEY_ID"):
            s3a_conf["access.key"] = access_key
            s3a_conf["secret.key"] = self._required("AWS_SECRET_ACCESS_KEY")
        return {
            f"spark.hadoop.fs.s3a.{name}": value for name, value in s3a_conf.items()
        }

    def _required(self, env_var: str) -> str:
        if not self.environment.get(env_var):
            raise ValueError(f"the environment variable {env_var} is not set")
        return self.environment[env_var]

    def _location(self, path_env_var: str, bucket_env_var: str) -> str:
        """Resolve a relative path against the bucket, if set. Return other paths unchanged."""
        path = self._required(path_env_var)
        bucket = self.environment.get(bucket_env_var)
        is_relative = "://" not in path and not path.startswith("/")
        return f"s3a://{bucket}/{path}" if bucket and is_relative else path

    def _flag(self, env_var: str, default: bool) -> bool:
        value = self.environment.get(env_var, str(default)).lower()
        if value not in ("true", "false"):
            raise ValueError(
                f"the environment variable {env_var} must be true or false"
            )
        return value == "true"
